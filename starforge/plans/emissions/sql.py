"""Reference SQL (DuckDB dialect) stating what each emissions query returns."""


def _num(c: str) -> str:
    cleaned = f"regexp_replace(replace(CAST({c} AS VARCHAR), ',', ''), '^\\s+|\\s+$', '', 'g')"
    return f"TRY_CAST(NULLIF({cleaned}, '') AS DOUBLE)"


PARSED = f"""
WITH parsed AS (
  SELECT *, {_num('population')} AS population_value,
         {_num('ghg_emissions_mtons_co2e')} AS emissions_value
  FROM emissions_data),
states AS (
  SELECT state_abbr, sum(emissions_value) AS total_emissions FROM parsed GROUP BY state_abbr)
"""

EMISSIONS_INGEST_SQL = PARSED + "SELECT * FROM parsed"

EMISSIONS_BY_LOCATION_SQL = """
SELECT latitude, longitude, ghg_emissions_mtons_co2e AS emissions FROM emissions_data"""

EMISSIONS_PER_PERSON_SQL = PARSED + """
SELECT county_state_name, population, emissions_value / NULLIF(population_value, 0) AS emissions_per_person
FROM parsed ORDER BY emissions_per_person DESC NULLS LAST"""

EMISSIONS_PER_PERSON_TOP10_SQL = PARSED + """
SELECT county_state_name, population, emissions_value / NULLIF(population_value, 0) AS emissions_per_person
FROM parsed
ORDER BY emissions_per_person DESC NULLS LAST, county_state_name ASC NULLS FIRST, population ASC NULLS FIRST
LIMIT 10"""

EMISSIONS_BY_STATE_SQL = PARSED + """
SELECT state_abbr, total_emissions FROM states ORDER BY total_emissions DESC NULLS LAST"""

EMISSIONS_TOP_STATES_SQL = PARSED + """
SELECT state_abbr, total_emissions FROM states
ORDER BY total_emissions DESC NULLS LAST, state_abbr ASC NULLS FIRST LIMIT 10"""

EMISSIONS_TOP_SHARE_SQL = PARSED + """
SELECT (SELECT sum(total_emissions) FROM (SELECT total_emissions FROM states
          ORDER BY total_emissions DESC NULLS LAST, state_abbr ASC NULLS FIRST LIMIT 10) AS t)
       / NULLIF((SELECT sum(total_emissions) FROM states), 0) * 100 AS top10_pct"""

EMISSIONS_TOP_COUNTIES_SQL = PARSED + """
SELECT county_state_name, population, emissions_value AS total_emissions FROM parsed
ORDER BY total_emissions DESC NULLS LAST, county_state_name ASC NULLS FIRST, population ASC NULLS FIRST
LIMIT 10"""

EMISSIONS_COUNTY_BAR_SQL = PARSED + """
SELECT county_state_name, sum(total_emissions) AS total_emissions
FROM (SELECT county_state_name, population, emissions_value AS total_emissions FROM parsed
      ORDER BY total_emissions DESC NULLS LAST, county_state_name ASC NULLS FIRST,
               population ASC NULLS FIRST LIMIT 10) AS top_rows
GROUP BY county_state_name"""

EMISSIONS_STATE_PER_CAPITA_SQL = PARSED + """
SELECT state_abbr, sum(population_value) AS total_population, sum(emissions_value) AS total_emissions,
       sum(emissions_value) / NULLIF(sum(population_value), 0) AS emissions_per_person
FROM parsed WHERE population_value IS NOT NULL AND emissions_value IS NOT NULL
GROUP BY state_abbr"""

EMISSIONS_CONCENTRATION_CURVE_SQL = PARSED + """
SELECT CAST(row_number() OVER w AS INTEGER) AS state_rank, state_abbr, total_emissions,
       sum(total_emissions) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / NULLIF(sum(total_emissions) OVER (), 0) * 100 AS cumulative_pct
FROM states WHERE total_emissions IS NOT NULL
WINDOW w AS (ORDER BY total_emissions DESC, state_abbr ASC NULLS FIRST)"""

EMISSIONS_GRID_CELLS_SQL = PARSED + """
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS county_rows, sum(emissions_value) AS total_emissions,
       sum(population_value) AS total_population
FROM parsed WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2"""

EMISSIONS_POPULATION_REGRESSION_SQL = PARSED + """
SELECT count(*) AS n, regr_slope(ln(emissions_value), ln(population_value)) AS slope,
       regr_intercept(ln(emissions_value), ln(population_value)) AS intercept,
       regr_r2(ln(emissions_value), ln(population_value)) AS r2
FROM parsed WHERE population_value > 0 AND emissions_value > 0"""
