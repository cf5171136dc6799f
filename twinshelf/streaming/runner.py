"""Shared trigger, checkpoint and state store setup for streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from twinshelf.sources.warehouse import Warehouse

# Rows can arrive arbitrarily late, so state cannot expire. Keep it off-heap in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query. `every` is a trigger interval such as "5 minutes", or None to use `availableNow`."""
    conf = warehouse.spark.conf
    missing_settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if conf.get(key, None) is None
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    try:
        for key, value in missing_settings.items():
            conf.set(key, value)
        return (
            writer.option("checkpointLocation", warehouse.stream_folder(name))
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in missing_settings:
            conf.unset(key)
