"""The flight warehouse: ETL from raw ticket files into a star schema, with reports and a dashboard."""
