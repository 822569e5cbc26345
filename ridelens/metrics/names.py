"""The names under which the metrics are published and stored."""

from __future__ import annotations

from enum import Enum


class Metric(Enum):
    """The values of the ``metrictype`` column."""

    PASSENGERS_PER_ROUTE = "TotalPassengersPerRoute"
    AVAILABLE_SEATS = "AvailableSeatsPerRoute"
    OCCUPANCY_PER_TRIP = "OccupancyPercentagePerTrip"
    TOTAL_PASSENGERS = "TotalPassengersForAllTrips"
    TOTAL_CAPACITY = "TotalSeatingCapacityForAllRoutes"
    TOTAL_OCCUPANCY = "TotalOccupancyPercentageForAllRoutes"
    AVERAGE_PASSENGERS = "AveragePassengersPerTransportType"
    PEAK_PASSENGERS = "TransportTypeWithMaxPassengers"
    LEAST_OCCUPIED_ROUTE = "RoutesWithLeastOccupancyPerTransportType"
    MAX_OPERATOR_OCCUPANCY = "OperatorWithMaxOccupancy"
    PASSENGER_WITH_MOST_TRIPS = "PassengerWithMostTrips"
    MOST_USED_TYPE = "MostUsedTransportTypeInLastHour"
    LEAST_OCCUPIED_TYPE = "LeastOccupiedTransportTypeInLastHour"
