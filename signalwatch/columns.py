"""Column names for the receiver logs and their derived features.

An *epoch* is one receiver's measurements at one ``time``, usually one row for each of 8 channels.
A *track* is one receiver's rows for one satellite (``prn``), ordered by the receiver's clock.
A *cross-section* is one receiver's rows with the same clock reading (``rx_time``).
"""

RECEIVER = ("receiver_id",)
EPOCH_KEY = ("receiver_id", "time")
ROW_KEY = ("row_id", "receiver_id", "time")
LABEL = "spoofed"
ISOLATION_SCORE = "iso_score"

# The values a receiver logs for each channel.
MEASUREMENTS = (
    "prn",
    "carrier_doppler_hz",
    "pseudorange_m",
    "rx_time",
    "tow",
    "carrier_phase",
    "ec",
    "lc",
    "pc",
    "pip",
    "pqp",
    "tcd",
    "cn0",
)

# Per-channel features aggregated by epoch, in model input order, mapped to their feature family.
CHANNEL_FEATURES = {
    "correlator_symmetry": "correlator",
    "correlator_distortion": "correlator",
    "prompt_balance": "correlator",
    "pip_pqp_ratio": "correlator",
    "pc_magnitude": "correlator",
    "ec_lc_ratio": "correlator",
    "el_power_ratio": "correlator",
    "residual_pd": "consistency",
    "timing_residual": "consistency",
    "carrier_pseudo_consistency": "consistency",
    "doppler_phase_consistency": "consistency",
    "pseudo_rate": "consistency",
    "doppler_velocity": "consistency",
    "phase_jump": "temporal",
    "tcd_jump": "temporal",
    "real_pseudo_jump": "temporal",
    "pseudo_rate_accel": "temporal",
    "tow_jump": "temporal",
    "carrier_doppler_hz_roll_std": "temporal",
    "cn0_roll_std": "temporal",
    "pseudorange_m_roll_std": "temporal",
    "carrier_doppler_hz_diff": "temporal",
    "cn0_diff": "temporal",
    "pseudorange_m_diff": "temporal",
    "cn0_dev": "cross_satellite",
    "pseudo_zero_flag": "consistency",
    "doppler_dev": "cross_satellite",
    "pseudo_dev": "cross_satellite",
}
STATISTICS = ("mean", "std", "min", "max")

# Signal strength, Doppler and pseudorange are used in both per-track and cross-satellite features.
SIGNALS = ("cn0", "carrier_doppler_hz", "pseudorange_m")
SECTION_FEATURES = (
    *(
        f"{signal}_{statistic}_time"
        for signal in SIGNALS
        for statistic in ("mean", "std")
    ),
    "prn_count",
)

FEATURE_TO_FAMILY = {
    **{
        f"{feature}_{statistic}": family
        for feature, family in CHANNEL_FEATURES.items()
        for statistic in STATISTICS
    },
    **dict.fromkeys(SECTION_FEATURES, "cross_satellite"),
}
EPOCH_FEATURES = tuple(FEATURE_TO_FAMILY)
