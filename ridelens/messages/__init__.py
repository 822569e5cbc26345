"""JSON serialization and deserialization of trips, routes and metric rows."""
