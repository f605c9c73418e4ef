"""Query plans of the warehouse: silver cleansing, the gold star schema,
reports, data-quality checks, analytics and the load jobs that write them."""
