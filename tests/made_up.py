"""Small test tables. All data is synthetic, including the deliberately corrupted text."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from signalwatch.columns import MEASUREMENTS
from signalwatch.functions.signals import L1_WAVELENGTH
from signalwatch.models.recurrent import RecurrentAutoencoder

LOG_ARROW_SCHEMA = pa.schema(
    [("row_id", pa.int64()), ("receiver_id", pa.int64())]
    + [("received_at", pa.timestamp("us", "UTC")), ("time", pa.int64())]
    + [(name, pa.string()) for name in ("channel", *MEASUREMENTS, "spoofed")]
)
INVALID_NUMBERS = (
    None,
    "",
    " ",
    "NaN",
    "inf",
    "N/A",
    "41,5",
    "41.2f",
    "0x1p3",
    "−1",
    "1e999",
    "\t7",
)
HEADER = (
    "time,channel,PRN,Carrier_Doppler_hz,Pseudorange_m,RX_time,TOW,Carrier_phase,"
    "EC,LC,PC,PIP,PQP,TCD,CN0"
)

_BASE_TIMESTAMP = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)


def _make_measurements(rng: Random, step: int, channel: int, is_spoofed: bool) -> dict:
    doppler = 900.0 * (channel - 3.5)
    pseudorange = (
        2.1e7 + 4e5 * channel - L1_WAVELENGTH * doppler * step / 4 + rng.gauss(0, 1)
    )
    rx_time = 250 + (step - (rng.random() < 0.04)) / 4
    prompt = rng.gauss(8000, 100)
    values = {
        "prn": 1 + 3 * (channel if rng.random() > 0.03 else 0) + step // 25 % 2,
        "carrier_doppler_hz": doppler + rng.gauss(0, 1),
        "pseudorange_m": pseudorange,
        "rx_time": rx_time,
        "tow": rx_time - 0.07,
        "carrier_phase": doppler * step / 4 + rng.gauss(0, 0.1),
        "ec": prompt * rng.gauss(0.62 if is_spoofed else 0.5, 0.01),
        "lc": prompt * rng.gauss(0.5, 0.01),
        "pc": prompt,
        "pip": prompt * rng.choice((-1, 1)),
        "pqp": rng.gauss(0, 300),
        "tcd": doppler + rng.gauss(0, 1),
        "cn0": rng.gauss(48, 1.5) if is_spoofed else rng.gauss(38 + channel, 0.3),
    }
    draw = rng.random()
    if draw < 0.05:
        values = dict.fromkeys(values, 0)
    elif draw < 0.08:
        values |= {"pseudorange_m": 0, "rx_time": rng.choice((0, -0.0)), "tow": 0}
    elif draw < 0.11:
        values["cn0"] = rng.choice((-1, 20, 33))
    return {name: str(round(value, 3)) for name, value in values.items()}


def _maybe_corrupt(rng: Random, text: str) -> str | None:
    draw = rng.random()
    if draw < 0.02:
        return rng.choice((*INVALID_NUMBERS, "CH3", " ch3", "7.5"))
    return rng.choice((f" {text} ", f"{float(text):+.14E}")) if draw < 0.04 else text


def make_log(epoch_counts: dict[int, int], seed: int = 1) -> pa.Table:
    """Generate each receiver's log with a spoofing attack, gaps, and late and duplicate records."""
    rng, rows = Random(seed), []
    for receiver, n_epochs in epoch_counts.items():
        records, step = [], 0
        for epoch in range(n_epochs):
            step += rng.choice((*[1] * 20, 4, 1500))
            is_spoofed = 0.5 <= epoch / n_epochs < 0.7
            for channel in range(8):
                record = {
                    "time": step - 30,
                    "channel": f"{'ch' * (receiver % 2)}{channel}",
                }
                fields = _make_measurements(rng, step, channel, is_spoofed) | {
                    "spoofed": str(int(is_spoofed))
                }
                record |= {
                    name: _maybe_corrupt(rng, text) for name, text in fields.items()
                }
                if epoch % 60 == 0:
                    record |= dict.fromkeys(MEASUREMENTS, f"ch{channel}")
                delivery_faults = (
                    [],
                    [record, record],
                    [record, record | {"cn0": "40"}],
                )
                copies = rng.choice((*delivery_faults, *[[record]] * 90))
                records += [
                    (len(records) + 300 * (rng.random() < 0.03), copy)
                    for copy in copies
                ]
        for position, record in sorted(records, key=lambda entry: entry[0]):
            arrival = {
                "receiver_id": receiver,
                "received_at": _BASE_TIMESTAMP + timedelta(seconds=position / 2),
            }
            rows.append({"row_id": 701 * len(rows) - 5000, **arrival, **record})
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, LOG_ARROW_SCHEMA)


def make_uploads() -> pa.Table:
    """Generate uploads covering every kind of malformed CSV the reader handles."""
    columns = HEADER.lower().split(",")
    rows = make_log({1: 30}, seed=5).sort_by("row_id").to_pylist()

    def format_row(row: dict, order: list[str] = columns, quote: str = "") -> str:
        return ",".join(f"{quote}{row.get(name) or ''}{quote}" for name in order)

    valid_line = format_row(dict.fromkeys(columns, "7"))
    reordered_columns = ["spoofed", "remark", *reversed(columns)]
    edge_case_lines = [
        *(valid_line + suffix for suffix in (",", ",1,2", "\r", '"', ',"open')),
        *(
            prefix + valid_line[1:]
            for prefix in (" +12 ", "1.0", "9" * 19, "٣", '"5"', '"5" ', "")
        ),
        *(
            "",
            " ",
            "8,ch1,3",
            "9",
            HEADER,
            "receiver restarted",
            '3,"a,""b""",""',
            '3,ch"1',
        ),
    ]
    plain_csv = "\n".join([HEADER, *map(format_row, rows[:90])]) + "\n"
    bodies = [
        plain_csv,
        plain_csv,
        "\ufeff\r\n\n"
        + "\r\n".join(
            [" , ".join(reordered_columns).upper()]
            + [
                format_row(row | {"remark": 'a ""b"", c'}, reordered_columns, '"')
                for row in rows[90:]
            ]
        ),
        "\n".join([HEADER, *edge_case_lines]),
        f'"{HEADER.replace(",", chr(34) + "," + chr(34))}",cn0,Spoofed\n{valid_line},99,true',
        f"{HEADER.replace(',TCD', '').replace('time,c', 'c')},spoofed\n{valid_line}\n\n{valid_line}",
        f"{valid_line}\n{valid_line}",
        HEADER,
        *(None, "", "\ufeff", "\n\r\n"),
    ]
    return pa.Table.from_pylist(
        [
            {
                "file_id": 50 - n,
                "receiver_id": 1 + n // 4,
                "file_name": "log.csv",
                "body": body,
            }
            for n, body in enumerate(bodies)
        ]
    )


def make_archive(seed: int = 2) -> pa.Table:
    """Generate scores with ties, gaps, duplicates, nulls, non-finite values and labels other than 0/1."""
    rng, rows = Random(seed), []

    def maybe_replace(value, *alternatives):
        return rng.choice(alternatives) if rng.random() < 0.05 else value

    for receiver, n_epochs in {1: 600, 2: 150, 3: 20, -4: 1}.items():
        time = -100
        for epoch in range(n_epochs):
            time += rng.choice((*[1] * 12, 19, 20, 21))
            label = int(epoch // 25 % 4 == 2)
            probability = round(min(max(rng.gauss(0.2 + 0.5 * label, 0.2), 0), 1), 2)
            error = rng.lognormvariate(label, 0.5)
            row = {
                "receiver_id": receiver,
                "time": time,
                "spoofed": maybe_replace(label, None, 2),
                "fold": maybe_replace(rng.randint(1, 5), None),
                "probability": maybe_replace(
                    float(probability), None, float("nan"), float("inf"), 0.5
                ),
                "recon_error": maybe_replace(
                    error, None, float("nan"), float("inf"), 0.0, 0.0, 0.0, 4e4
                ),
            }
            rows += [row] * maybe_replace(1, 2, 3)
    rng.shuffle(rows)
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64())
    return pa.Table.from_pylist(rows, pa.schema(zip(rows[0], types)))


def _trees(
    rng: Random, n_trees: int, thresholds: dict[int, list[float]], **leaf_samplers
) -> list[dict]:
    trees = []
    for tree_id in rng.sample(range(100), n_trees):
        nodes = [(-1, -1, -1, 0.0)]
        for _ in range(rng.choice((0, 3, 8, 14))):
            parent = rng.choice(
                [index for index, node in enumerate(nodes) if node[0] < 0]
            )
            feature = rng.choice(list(thresholds))
            nodes[parent] = (
                len(nodes) + 1,
                len(nodes),
                feature,
                rng.choice(thresholds[feature]),
            )
            nodes += [(-1, -1, -1, 0.0)] * 2
        columns = dict(
            zip(
                ("left_child", "right_child", "split_feature", "split_cut"), zip(*nodes)
            )
        )
        columns |= {
            name: [sampler() for _ in nodes] for name, sampler in leaf_samplers.items()
        }
        arrays = {
            k: np.array(v, np.int32 if type(v[0]) is int else float)
            for k, v in columns.items()
        }
        trees.append({"tree_id": tree_id, **arrays})
    return trees


def make_detector_tables(seed: int = 3) -> dict[str, pa.Table]:
    """Generate a random detector with an obsolete feature and some split thresholds equal to feature values."""
    rng = Random(seed)
    typical_values = {
        "prn_count": [7.0, 8.0],
        "retired_feature": [0.0],
        "pseudo_zero_flag_max": [0.0, 1.0],
        "ec_lc_ratio_min": [0.9, 0.97, 1.1],
        "cn0_std_time": [1.5, 2.4, 9.0],
        "tcd_jump_min": [0.1, 0.2, 0.4],
    }
    feature_names = [*typical_values, "correlator_distortion_min"]
    thresholds = dict(enumerate(typical_values.values()))
    forest = _trees(rng, 12, thresholds, leaf_size=lambda: rng.choice((0, 1, 2, 9)))
    booster = _trees(
        rng, 25, thresholds | {7: [-0.7, -0.5]}, leaf_value=lambda: rng.gauss(0, 0.4)
    )
    config = {
        "bundle_name": "made_up",
        "threshold": 0.45,
        "lstm_thresh": 1.6,
        "feat_cols": feature_names,
        "aug_cols": [*feature_names, "iso_score"],
        "scaler_mean": [8.0, 0.5, 0.4, 1.0, 5.0, 2.0, 0.0],
        "scaler_scale": [60.0, 1.0, 0.5, 0.6, 4.0, 2.0, 0.05],
    }
    network = [
        {
            "tensor_name": name,
            "n_rows": np.int32(tensor.shape[0]),
            "n_cols": np.int32(tensor.shape[1]),
            "weights": 3 * tensor.ravel(),
        }
        for name, tensor in sorted(
            RecurrentAutoencoder.random(len(feature_names), seed).tensors.items()
        )
    ]
    return {
        "config": pa.Table.from_pylist([config]),
        "forest": pa.Table.from_pylist(
            [
                tree | {"sample_size": np.int32(rng.choice((2, 50, 400)))}
                for tree in forest
            ]
        ),
        "booster": pa.Table.from_pylist(booster),
        "network": pa.Table.from_pylist(network),
    }


def tables() -> dict[str, pa.Table]:
    return {
        "train_log": make_log({1: 170, -2: 70, 3: 45, 4: 12, 5: 2, 6: 1}),
        "field_log": make_log({1: 110, 2: 22, 7: 21, 8: 20, 9: 2}, seed=4).drop_columns(
            "spoofed"
        ),
        "log_files": make_uploads(),
        "score_archive": make_archive(),
        **{
            f"saved_{component}": table
            for component, table in make_detector_tables().items()
        },
    }


def write_tables(directory: Path, tables_by_name: dict[str, pa.Table]) -> str:
    for name, table in tables_by_name.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)
