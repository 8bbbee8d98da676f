"""Alert job configuration: monitored metrics, sliding windows and thresholds."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from fleetpulse.layouts import CPU, DISK, MEM, NET, Layout

# Raw readings have a time of day but no date. This UTC date is used unless another is given.
DEFAULT_DAY = date(2025, 3, 14)

EARLIEST_PAIR = "earliest_pair"


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of ``size`` seconds, starting at every multiple of ``slide``."""

    size: int = 30
    slide: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(f"the slide must be between 1 and the window size: {self}")


@dataclass(frozen=True)
class Signal:
    """A monitored metric. ``label`` is the alert raised when it alone exceeds its threshold."""

    layout: Layout
    metric: str
    column: str
    threshold: float | None
    label: str


@dataclass(frozen=True)
class AlertJob:
    """A job that joins two signals on server and time, aggregates per window and labels alerts.

    ``first_window`` controls which leading partial windows are dropped: ``EARLIEST_PAIR`` drops
    those that start before the earliest joined pair across all servers, a clock time
    (``HH:mm:ss``) drops those that start at an earlier time of day, and ``None`` keeps all.
    ``compare_rounded`` controls whether thresholds apply to the reported two-decimal values or to
    the unrounded ones.
    """

    name: str
    first: Signal
    second: Signal
    both_label: str
    statistic: Literal["avg", "max"]
    first_window: str | None = EARLIEST_PAIR
    window: SlidingWindow = SlidingWindow()
    compare_rounded: bool = True

    def __post_init__(self) -> None:
        if self.statistic not in ("avg", "max"):
            raise ValueError(
                f"the statistic must be 'avg' or 'max': {self.statistic!r}"
            )
        if self.first_window not in (None, EARLIEST_PAIR) and not re.fullmatch(
            r"([01][0-9]|2[0-3])(:[0-5][0-9]){2}", self.first_window
        ):
            raise ValueError(
                f"the first window must be a time (HH:mm:ss): {self.first_window!r}"
            )

    @property
    def signals(self) -> dict[str, Signal]:
        return {"first": self.first, "second": self.second}

    @property
    def layouts(self) -> tuple[Layout, Layout]:
        return self.first.layout, self.second.layout

    @property
    def value_columns(self) -> tuple[str, str]:
        return self.first.column, self.second.column

    @property
    def thresholds(self) -> tuple[float | None, float | None]:
        return self.first.threshold, self.second.threshold

    def with_thresholds(self, first: float | None, second: float | None) -> "AlertJob":
        """Return a copy with new thresholds. A missing or non-finite one disables all alerts."""
        return replace(
            self,
            first=replace(self.first, threshold=first),
            second=replace(self.second, threshold=second),
        )

    def with_threshold_set(self, thresholds: Mapping[str, float | None]) -> "AlertJob":
        """Return a copy with thresholds from a mapping with keys such as ``cpu_threshold``."""
        return self.with_thresholds(
            *(thresholds.get(f"{layout.name}_threshold") for layout in self.layouts)
        )

    def with_all_windows(self) -> "AlertJob":
        """Return a copy that keeps the leading partial windows."""
        return replace(self, first_window=None)


# The two built-in jobs, with their default thresholds and alert labels.
CPU_MEM = AlertJob(
    name="cpu_mem",
    first=Signal(CPU, "cpu_pct", "avg_cpu", 90.73, "CPU spike suspected"),
    second=Signal(MEM, "mem_pct", "avg_mem", 77.73, "Memory saturation suspected"),
    both_label="High CPU + Memory stress",
    statistic="avg",
    first_window=EARLIEST_PAIR,
)
NET_DISK = AlertJob(
    name="net_disk",
    first=Signal(NET, "net_in", "max_net_in", 4672.74, "Possible DDoS"),
    second=Signal(DISK, "disk_io", "max_disk_io", 4519.4, "Disk thrash suspected"),
    both_label="Network flood + Disk thrash suspected",
    statistic="max",
    first_window="20:54:00",
)
JOBS = (CPU_MEM, NET_DISK)
