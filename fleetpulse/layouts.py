"""Schemas and column layouts for the wide dataset, topic messages and raw tables."""

from dataclasses import dataclass

KEY_COLUMNS = ("ts", "server_id")
METRICS = ("cpu_pct", "mem_pct", "net_in", "net_out", "disk_io")
PERCENT_METRICS = ("cpu_pct", "mem_pct")

DATASET_FILE = "dataset.csv"
DATASET_COLUMNS = KEY_COLUMNS + METRICS
# Read all columns as strings so that invalid values can be quarantined verbatim.
DATASET_SCHEMA = ", ".join(f"{name} string" for name in DATASET_COLUMNS)

POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
POSITION_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"
MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, broker_ts timestamp, payload string"


@dataclass(frozen=True)
class Layout:
    """A group of metrics published to one topic and ingested into one raw table."""

    name: str
    topic: str
    table: str
    metrics: tuple[str, ...]
    number_type: str

    @property
    def columns(self) -> tuple[str, ...]:
        return KEY_COLUMNS + self.metrics

    @property
    def file_name(self) -> str:
        return f"{self.table}.csv"

    def schema(self, number_type: str | None = None) -> str:
        """Return the raw table's DDL schema, optionally overriding the metric data type."""
        metric_fields = ", ".join(
            f"{name} {number_type or self.number_type}" for name in self.metrics
        )
        return f"ts string, server_id string, {metric_fields}"


# Topic names, raw table names, metric columns and the data type the alert jobs read them as.
CPU = Layout("cpu", "topic-cpu", "cpu_data", ("cpu_pct",), "float")
MEM = Layout("mem", "topic-mem", "mem_data", ("mem_pct",), "float")
NET = Layout("net", "topic-net", "net_data", ("net_in", "net_out"), "double")
DISK = Layout("disk", "topic-disk", "disk_data", ("disk_io",), "double")
LAYOUTS = (CPU, MEM, NET, DISK)
