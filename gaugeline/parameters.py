"""The five parameters of an analysis, with their defaults and limits."""

from dataclasses import dataclass, fields

# The supported bucket widths in hours. Each divides a day evenly, so buckets align with midnight.
INTERVAL_HOURS = {"1H": 1, "6H": 6, "12H": 12, "1D": 24}

# Inclusive upper bounds.
MAX_ROLLING_WINDOW = 100_000
MAX_ANOMALY_Z = 1000.0
MAX_TOP_N = 1_000_000


@dataclass(frozen=True)
class Parameters:
    """Validated analysis parameters. Out-of-range values raise ``ValueError`` before any job starts.

    User input is first normalized by ``operators.requests``, which never rejects a value.
    """

    resample_interval: str = "6H"
    rolling_window: int = 4
    anomaly_z: float = 3.0
    top_n_anomalies: int = 20
    baseline_instrument: str = ""

    def __post_init__(self) -> None:
        if self.resample_interval not in INTERVAL_HOURS:
            raise ValueError(
                f"resample_interval must be one of {', '.join(INTERVAL_HOURS)}"
            )
        if not 1 <= self.rolling_window <= MAX_ROLLING_WINDOW:
            raise ValueError(f"rolling_window must be from 1 to {MAX_ROLLING_WINDOW}")
        if not 0 < self.anomaly_z <= MAX_ANOMALY_Z:
            raise ValueError(f"anomaly_z must be above 0 and at most {MAX_ANOMALY_Z}")
        if not 1 <= self.top_n_anomalies <= MAX_TOP_N:
            raise ValueError(f"top_n_anomalies must be from 1 to {MAX_TOP_N}")


DEFAULTS = Parameters()
PARAMETER_NAMES = tuple(field.name for field in fields(Parameters))
