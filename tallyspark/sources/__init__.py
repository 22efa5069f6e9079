from tallyspark.sources.tables import (
    SOURCE_TABLES,
    read_csv,
    read_table,
    read_tables,
    with_stored_order,
    write_csv,
)

__all__ = ["SOURCE_TABLES", "read_csv", "read_table", "read_tables", "with_stored_order", "write_csv"]
