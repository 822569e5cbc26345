"""Reports for planners and operators, beyond the published metrics."""
