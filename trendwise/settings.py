"""Job parameters shared by every module, and the working-folder rule."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Defaults of the hot-items jobs: page views ('pv'), one-hour windows sliding
# every five minutes, five items per window.
DEFAULT_BEHAVIOR = "pv"
DEFAULT_TOP_N = 5


@dataclass(frozen=True)
class WindowSpec:
    """Sliding event-time windows aligned to the epoch, in whole seconds.

    A window ending at ``e`` holds times ``t`` with ``e - size <= t < e``;
    window ends are multiples of ``slide``. ``size`` must be a multiple of
    ``slide`` so that each window is a union of whole panes (slide-long
    intervals), which lets counts be built once per pane and summed.
    """

    size_s: int = 3600
    slide_s: int = 300

    def __post_init__(self) -> None:
        if self.size_s <= 0 or self.slide_s <= 0:
            raise ValueError("window size and slide must be positive")
        if self.size_s % self.slide_s:
            raise ValueError("window size must be a multiple of the slide")

    @property
    def panes(self) -> int:
        """Number of panes, and of windows, that each event falls into."""
        return self.size_s // self.slide_s

    @property
    def size(self) -> str:
        return f"{self.size_s} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_s} seconds"


DEFAULT_WINDOWS = WindowSpec()


def parse_duration(text: str | int) -> int:
    """Seconds in a duration such as ``"1 hour"``, ``"5 minutes"`` or ``300``."""
    if isinstance(text, int):
        return text
    units = {"s": 1, "sec": 1, "second": 1, "m": 60, "min": 60, "minute": 60,
             "h": 3600, "hour": 3600, "d": 86400, "day": 86400}
    parts = str(text).strip().split()
    if len(parts) == 1:
        return int(parts[0])
    amount, unit = parts
    unit = unit.lower().rstrip("s") if unit.lower() not in units else unit.lower()
    return int(float(amount) * units[unit])


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, output tables and lineage cuts below it so
    that any executor can reach them and they outlive lost executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of ``job``."""
    return f"{shared_work_dir(spark)}/trendwise/{job}/{uuid.uuid4().hex}"
