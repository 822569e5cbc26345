WITH counted AS (
    SELECT seq, passenger_name, row_number() OVER (PARTITION BY passenger_name ORDER BY seq) AS passenger_trips
    FROM trips
    WHERE passenger_name IS NOT NULL
), led AS (
    SELECT *, max(passenger_trips) OVER (ORDER BY seq) AS leader_trips FROM counted
)
SELECT seq, passenger_name, passenger_trips,
       first_value(passenger_name) OVER (PARTITION BY leader_trips ORDER BY seq) AS leader_name, leader_trips
FROM led
