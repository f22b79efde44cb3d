"""DataFrame operators: quality, metrics, report views, insights and reports."""
