"""Row-level signal physics features, as named columns for ``withColumns``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalwatch.functions.text import parse_sql_expressions

# Speed of light in m/s, and the frequency in Hz and wavelength in m of the L1 carrier.
SPEED_OF_LIGHT = 299792458
L1_FREQUENCY = 1575420000
L1_WAVELENGTH = SPEED_OF_LIGHT / L1_FREQUENCY


def correlator_shape() -> dict[str, Column]:
    """Measure correlation peak distortion, which occurs when a spoofed signal overlaps a real one.

    The epsilon terms keep idle channels at 0. Saved models depend on their exact values.
    """
    return parse_sql_expressions(
        correlator_symmetry="try_divide(ec - lc, pc + 1e-9)",
        correlator_distortion="try_divide(abs(ec - lc), pc + 1e-6)",
        prompt_balance="try_divide(pc, ec + lc + 1e-6)",
        pip_pqp_ratio="try_divide(pip, pqp + 1e-6)",
        pc_magnitude="sqrt(pip * pip + pqp * pqp)",
        ec_lc_ratio="try_divide(ec, lc + 1e-9)",
        el_power_ratio="try_divide(ec * ec + lc * lc, pc * pc + 1e-9)",
    )


def consistency_checks() -> dict[str, Column]:
    """Compute Doppler velocity and the timing and carrier phase residuals against pseudorange."""
    return parse_sql_expressions(
        doppler_velocity=f"{L1_WAVELENGTH}D * carrier_doppler_hz",
        timing_residual=f"abs((tow - rx_time) - pseudorange_m / {SPEED_OF_LIGHT})",
        carrier_pseudo_consistency=f"abs(carrier_phase * {L1_WAVELENGTH}D - pseudorange_m)",
    )


def signed_timing() -> dict[str, Column]:
    """Compute the clock-based and range-based propagation delays and their signed difference."""
    clock_delay = F.col("tow") - F.col("rx_time")
    range_delay = F.col("pseudorange_m") / SPEED_OF_LIGHT
    return {
        "tow_rx_diff": clock_delay,
        "expected_propagation": range_delay,
        "timing_residual": clock_delay - range_delay,
    }


def early_late_difference() -> Column:
    """Compute the correlator ratio (early - late) / prompt, or null for an idle channel."""
    return F.expr("try_divide(ec - lc, pc)")
