"""Row-by-row reference implementations for testing Spark logic that SQL cannot express."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from signalwatch.columns import MEASUREMENTS


def split_line(line: str) -> list[str] | None:
    """Parse a CSV line character by character, returning None for a misplaced or unclosed quote."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def read_upload(upload: dict) -> tuple[dict, list[dict]]:
    """Parse an uploaded file and return its audit record and valid rows."""
    required = ("time", "channel", *MEASUREMENTS)
    text = (upload["body"] or "").removeprefix("\ufeff").replace("\r\n", "\n")
    lines = [
        (line_no, line) for line_no, line in enumerate(text.split("\n"), 1) if line
    ]
    header = (
        [name.strip(" ").lower() for name in split_line(lines[0][1])] if lines else []
    )
    missing = sorted(set(required) - set(header)) if lines else []
    valid_rows = []
    for line_no, line in [] if missing else lines[1:]:
        fields = split_line(line)
        if fields is None or len(fields) > len(header):
            continue
        fields += [""] * len(header)
        values_by_column = {name: fields[header.index(name)] for name in header}
        row = {
            name: values_by_column.get(name) or None for name in (*required, "spoofed")
        }
        time = (row["time"] or "").strip(" ")
        digits = time[1:] if time[:1] in "+-" else time
        if digits.isascii() and digits.isdigit() and -(2**63) <= int(time) < 2**63:
            line_key = {"file_id": upload["file_id"], "line_no": line_no}
            row["time"] = int(time)
            valid_rows.append({**line_key, "receiver_id": upload["receiver_id"], **row})
    audit = {
        "file_id": upload["file_id"],
        "receiver_id": upload["receiver_id"],
        "status": "rejected" if missing else "accepted" if lines else "empty",
        "missing_columns": ",".join(missing),
        "has_label": "spoofed" in header,
        "data_lines": len(lines[1:]),
        "accepted_lines": len(valid_rows),
        "quarantined_lines": len(lines[1:]) - len(valid_rows),
    }
    return audit, valid_rows


def traverse_tree(
    tree: dict, vector: list[float], ties_go_left: bool
) -> tuple[int, int]:
    """Return the index and depth of the leaf that a feature vector reaches."""
    node = depth = 0
    while tree["left_child"][node] >= 0:
        value = vector[tree["split_feature"][node]]
        threshold = tree["split_cut"][node]
        branch = (
            "left_child"
            if value < threshold or (ties_go_left and value == threshold)
            else "right_child"
        )
        node, depth = tree[branch][node], depth + 1
    return node, depth


def _average_path_length(n: int) -> float:
    return (
        max(n - 1, 0)
        if n <= 2
        else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
    )


def _sigmoid(x):
    return np.exp(-np.logaddexp(0, -x))


class ReferenceDetector:
    """Double-precision reference detector loaded from a folder's ``saved_`` tables."""

    def __init__(self, folder: str):
        (self.config,), self.forest, self.booster, network = (
            pq.read_table(f"{folder}/saved_{component}.parquet").to_pylist()
            for component in ("config", "forest", "booster", "network")
        )
        self.tensors = {
            row["tensor_name"]: np.reshape(
                row["weights"], (row["n_rows"], row["n_cols"])
            ).squeeze()
            for row in network
        }

    def iso_score(self, vector: list[float]) -> float:
        normalized_lengths = []
        for tree in self.forest:
            leaf, depth = traverse_tree(tree, vector, ties_go_left=True)
            path_length = depth + _average_path_length(tree["leaf_size"][leaf])
            normalized_lengths.append(
                path_length / _average_path_length(tree["sample_size"])
            )
        return -(2 ** -np.mean(normalized_lengths))

    def probability(self, inputs: list[float]) -> float:
        return _sigmoid(
            sum(
                t["leaf_value"][traverse_tree(t, inputs, False)[0]]
                for t in self.booster
            )
        )

    def feature_errors(self, window: list[list[float]]) -> np.ndarray:
        scaled = (np.array(window) - self.config["scaler_mean"]) / self.config[
            "scaler_scale"
        ]
        decoder_input = self._dense(
            "dec_fc", self._dense("enc_fc", self._recur("encoder", scaled)[-1])
        )
        reconstructed = [
            self._dense("out_fc", hidden)
            for hidden in self._recur("decoder", [decoder_input] * 20)
        ]
        return ((reconstructed - scaled) ** 2).mean(axis=0)

    def score(
        self, vectors: pa.Table, bounds: tuple[float, float] | None = None
    ) -> pd.DataFrame:
        """Compute all intermediate and final scores for each epoch."""
        rows = sorted(
            vectors.to_pylist(), key=lambda row: (row["receiver_id"], row["time"])
        )
        for _, receiver_rows in groupby(rows, key=lambda row: row["receiver_id"]):
            epochs = list(receiver_rows)
            features = [row["features"] for row in epochs]
            errors = [
                self.feature_errors(features[end - 20 : end])
                for end in range(20, len(features) + 1)
            ]
            for position, row in enumerate(epochs):
                row["iso_score"] = self.iso_score(row["features"])
                row["probability"] = self.probability(
                    [*row["features"], row["iso_score"]]
                )
                row["feature_errors"] = (
                    errors[max(position - 19, 0)] if errors else np.zeros(1)
                )
                row["recon_error"], row["padded"] = (
                    row["feature_errors"].mean(),
                    position < 19,
                )
        scores = pd.DataFrame(rows)
        lo, hi = bounds or np.percentile(scores.recon_error, [1, 99])
        scaled = (scores.recon_error.clip(lo, hi) - lo) / (hi - lo + 1e-9)
        scores["confidence"] = 0.7 * scores.probability + 0.3 * scaled
        return scores.assign(
            spoofed=(scores.confidence >= self.config["threshold"]).astype(int)
        )

    def _dense(self, layer: str, vector: np.ndarray) -> np.ndarray:
        return self.tensors[f"{layer}.weight"] @ vector + self.tensors[f"{layer}.bias"]

    def _recur(self, lstm_name: str, sequence) -> list[np.ndarray]:
        for layer in ("l0", "l1"):
            param_names = ("weight_ih", "bias_ih", "weight_hh", "bias_hh")
            w_ih, b_ih, w_hh, b_hh = (
                self.tensors[f"{lstm_name}.{name}_{layer}"] for name in param_names
            )
            h, c, outputs = np.zeros(64), np.zeros(64), []
            for x in sequence:
                i, f, g, o = np.split(w_ih @ x + b_ih + w_hh @ h + b_hh, 4)
                c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
                h = _sigmoid(o) * np.tanh(c)
                outputs.append(h)
            sequence = outputs
        return sequence
