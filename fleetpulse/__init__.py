"""Fleet monitoring on Spark: publish, ingest, alert on and analyse server metrics."""

from fleetpulse.config import CPU_MEM, NET_DISK, AlertJob, Signal, SlidingWindow

__all__ = ["CPU_MEM", "NET_DISK", "AlertJob", "Signal", "SlidingWindow"]
