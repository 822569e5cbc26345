"""The thirteen published metrics: final values, histories, a common row schema, and queries on stored rows.

In all metrics, trips are not deduplicated, negative counts are summed as is, strings are compared
exactly, and trips with a null grouping key are excluded from that grouping.
"""
