SELECT *, people / residents AS city_share, sum(people) OVER w / sum(residents) OVER w AS state_share,
    rank() OVER (w ORDER BY people DESC) AS state_rank
FROM (
    SELECT city, state_code, race, max(race_count)::BIGINT AS people, residents
    FROM city_demographics JOIN $cities USING (city, state_code)
    WHERE residents > 0 AND race IS NOT NULL AND race_count IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY state_code, race)
