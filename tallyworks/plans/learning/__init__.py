"""Online course pipeline: raw exports to bronze, silver and gold tables and ten reports."""
