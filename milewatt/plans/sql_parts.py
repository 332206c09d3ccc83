"""Common table expressions (CTEs) shared by multiple SQL statements."""

from milewatt.sources.schemas import SURVEY_TABLES

STUDY_MONTHS = """
study_months AS (
    SELECT strftime(day, '%Y%m') AS tdaydate, tdaydate::INT AS month, day(last_day(day))::INT AS calendar_days,
           CASE WHEN month BETWEEN 200808 AND 200812 THEN 61 - calendar_days ELSE calendar_days END AS study_days
    FROM generate_series(DATE '2008-03-01', DATE '2009-04-01', INTERVAL 1 MONTH) AS firsts(day))"""

FACTORS = f"""{STUDY_MONTHS},
factors AS (
    SELECT month, count(*) AS households, 117538000 / count(*) AS exact_factor, 117538000 // count(*) AS factor,
           calendar_days, study_days, (117538000 // count(*)) * study_days AS multiplier
    FROM households JOIN study_months USING (tdaydate) GROUP BY month, calendar_days, study_days)"""

FUELLED_TRIPS = """
fuelled_trips AS (
    SELECT t.*, v.epatmpg, t.trpmiles::DOUBLE / v.epatmpg::DOUBLE AS gallons
    FROM trips t JOIN vehicles v USING (houseid, vehid, tdaydate) WHERE t.trpmiles > 0 AND v.epatmpg > 0)"""

BASELINE = f"""{FACTORS}, {FUELLED_TRIPS},
baseline AS (
    SELECT month, count(*) AS trips, sum(gallons) AS gallons, sum(gallons) * 8.887e-9 * multiplier AS baseline_mt
    FROM fuelled_trips JOIN study_months USING (tdaydate) JOIN factors USING (month) GROUP BY month, multiplier)"""

REPORTED_DAYS = """
reported_days AS (
    SELECT houseid, vehid, tdaydate, epatmpg, count(*) AS trips, sum(trpmiles)::DECIMAL(24,5) AS mpd,
           nullif(epatmpg, 0)::DOUBLE AS mpg
    FROM trips JOIN vehicles USING (houseid, vehid, tdaydate) GROUP BY houseid, vehid, tdaydate, epatmpg)"""

DRIVEN_DAYS = """
driven_days AS (
    SELECT v.*, mpd, coalesce(hhstate, 'unknown') AS state, mpd::DOUBLE / nullif(epatmpg, 0)::DOUBLE AS gallons
    FROM vehicles v JOIN (
        SELECT houseid, vehid, tdaydate, sum(trpmiles)::DECIMAL(24,5) AS mpd FROM trips WHERE trpmiles > 0 GROUP BY ALL
    ) USING (houseid, vehid, tdaydate))"""

HOUSEHOLD_FUEL = f"""{FUELLED_TRIPS},
household_fuel AS (
    SELECT h.*, (SELECT coalesce(sum(gallons), 0) FROM fuelled_trips t WHERE t.houseid = h.houseid) AS gallons
    FROM households h)"""

THRESHOLDS = "thresholds AS (SELECT unnest(range(5, 101, 5))::INT AS threshold_miles)"

SERIES = """
series AS (
    SELECT dataset, msn, yyyymm, max(value) AS value FROM (
        SELECT 'electric_co2' AS dataset, * FROM electric_co2
        UNION ALL SELECT 'transport_co2', * FROM transport_co2
        UNION ALL SELECT 'generation', * FROM generation
    ) GROUP BY ALL)"""

GRIDS = f"""{SERIES},
actual_grid AS (
    SELECT yyyymm AS grid_month, c.value AS co2_mt, g.value AS million_kwh,
           c.value::DOUBLE / nullif(g.value, 0)::DOUBLE AS intensity
    FROM series c JOIN series g USING (yyyymm)
    WHERE (c.dataset, c.msn, g.dataset, g.msn) = ('electric_co2', 'TXEIEUS', 'generation', 'ELETPUS')
      AND yyyymm::VARCHAR NOT LIKE '%13'),
mix_generation AS (
    SELECT yyyymm, (n.value + g.value + w.value)::DECIMAL(22,3) AS million_kwh
    FROM series n JOIN series g USING (dataset, yyyymm) JOIN series w USING (dataset, yyyymm)
    WHERE (dataset, n.msn, g.msn, w.msn) = ('generation', 'NUETPUS', 'NGETPUS', 'WYETPUS')
      AND yyyymm::VARCHAR NOT LIKE '%13'),
mix_grid AS (
    SELECT yyyymm AS grid_month, value AS co2_mt, million_kwh,
           value::DOUBLE / nullif(million_kwh, 0)::DOUBLE AS intensity
    FROM series JOIN mix_generation USING (yyyymm)
    WHERE dataset = 'electric_co2' AND msn = 'NNEIEUS' AND yyyymm BETWEEN 201401 AND 201412)"""

TIMED_TRIPS = """
clock AS (SELECT n::INT AS minute, printf('%02d%02d', n // 60, n % 60) AS hhmm FROM range(1440) AS minutes(n)),
timed_trips AS (
    SELECT t.*, s.minute AS start_minute, e.minute AS end_minute
    FROM trips t LEFT JOIN clock s ON s.hhmm = t.strttime LEFT JOIN clock e ON e.hhmm = t.endtime)"""

CORRECTED_TRIPS = """
newest_updates AS (
    SELECT * FROM trip_updates
    QUALIFY row_number() OVER (PARTITION BY houseid, personid, tdtrpnum ORDER BY edited_at DESC, update_id DESC) = 1),
corrected_trips AS (
    SELECT houseid, personid, tdtrpnum, vehid, tdaydate, trpmiles, 'kept' AS outcome, NULL::BIGINT AS update_id
    FROM trips ANTI JOIN newest_updates USING (houseid, personid, tdtrpnum)
    UNION ALL
    SELECT houseid, personid, tdtrpnum, u.vehid, u.tdaydate, u.trpmiles,
           CASE WHEN t.houseid IS NULL THEN 'added' ELSE 'updated' END, update_id
    FROM newest_updates u LEFT JOIN trips t USING (houseid, personid, tdtrpnum) WHERE op <> 'delete')"""

_INTEGER = "' *[+-]?[0-9]+ *'"
_NUMBER = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_CSV_FIELDS = """
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"][^,]*|),')] END"""

ENERGY_FIELDS = f"""
energy_fields AS (
    SELECT dataset, line_no, f[1] AS msn, f[2] AS yyyymm, f[3] AS value, f[4] AS column_order, f[5] AS description,
           f[6] AS unit, regexp_full_match(f[3], {_NUMBER}) AS is_number,
           CASE WHEN is_number THEN try_cast(trim(f[3]) AS DECIMAL(12,3)) END AS number,
           CASE WHEN regexp_full_match(f[2], {_INTEGER}) THEN try_cast(f[2] AS INT) END AS month,
           CASE WHEN regexp_full_match(f[4], {_INTEGER}) THEN try_cast(f[4] AS INT) END AS place
    FROM (SELECT *, {_CSV_FIELDS} AS f FROM energy_lines WHERE line_no > 1) WHERE len(f) = 6)"""

ENERGY_RELEASE = f"""{ENERGY_FIELDS},
energy_release AS (
    SELECT dataset, msn, month AS yyyymm, number AS value FROM energy_fields
    WHERE length(msn) <= 10 AND month IS NOT NULL AND (number IS NOT NULL OR NOT is_number)
    QUALIFY row_number() OVER (PARTITION BY dataset, msn, month ORDER BY line_no) = 1)"""

_DECLARED_ROWS = ", ".join(
    f"('{table.name}', '{field.name}', '{field.data_type}', {field.width or 0}, {position}, {field.name in table.key})"
    for table in SURVEY_TABLES
    for position, field in enumerate(table.fields)
)

DECLARED = f"declared(dataset, name, data_type, width, place, in_key) AS (VALUES {_DECLARED_ROWS})"

SURVEY_HEADERS = f"""{DECLARED},
split_lines AS (SELECT delivery_id, dataset, line_no, {_CSV_FIELDS} AS fields FROM survey_lines),
header_names AS (
    SELECT delivery_id, dataset, coalesce([lower(trim(f, ' ')) FOR f IN max(fields) FILTER (line_no = 1)], []) AS names
    FROM split_lines GROUP BY delivery_id, dataset),
headers AS (
    SELECT *, [n FOR n IN names IF NOT list_contains(all_names, n)] AS unknown_names,
           [n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1] AS repeated_names,
           [n FOR n IN key_names IF NOT list_contains(names, n)] AS missing_keys,
           [n FOR n IN all_names IF NOT list_contains(names || key_names, n)] AS absent_columns
    FROM header_names JOIN (
        SELECT dataset, list(name) AS all_names, list(name ORDER BY place) FILTER (in_key) AS key_names
        FROM declared GROUP BY dataset) USING (dataset)),
files AS (SELECT *, len(unknown_names || repeated_names || missing_keys) = 0 AS usable FROM headers)"""

SURVEY_LINES = f"""{SURVEY_HEADERS},
data_lines AS (
    SELECT delivery_id, dataset, line_no, fields, names, usable,
           coalesce(len(fields) = len(names), false) AS well_formed,
           NOT list_has_any(key_names, missing_keys || repeated_names) AS keyed,
           [rtrim(fields[list_position(names, n)], ' ') FOR n IN key_names] AS key
    FROM split_lines JOIN files USING (delivery_id, dataset) WHERE line_no > 1),
cells AS (
    SELECT delivery_id, dataset, line_no, unnest(names) AS name, unnest(fields) AS raw_value
    FROM data_lines WHERE usable AND well_formed),
field_errors AS (
    SELECT delivery_id, dataset, line_no, name AS column_name, CASE
        WHEN data_type = 'string' THEN CASE WHEN length(rtrim(raw_value, ' ')) > width THEN 'too_long' END
        WHEN trim(raw_value, ' ') = '' THEN 'empty_number'
        WHEN NOT regexp_full_match(raw_value, {_NUMBER}) THEN 'not_a_number'
        WHEN data_type = 'smallint' AND NOT regexp_full_match(raw_value, {_INTEGER}) THEN 'not_a_number'
        WHEN CASE data_type
            WHEN 'smallint' THEN try_cast(raw_value AS SMALLINT) IS NULL
            WHEN 'double' THEN NOT coalesce(isfinite(try_cast(raw_value AS DOUBLE)), false)
            WHEN 'decimal(6,2)' THEN try_cast(raw_value AS DECIMAL(6,2)) IS NULL
            WHEN 'decimal(10,2)' THEN try_cast(raw_value AS DECIMAL(10,2)) IS NULL
            WHEN 'decimal(11,5)' THEN try_cast(raw_value AS DECIMAL(11,5)) IS NULL
            WHEN 'decimal(13,5)' THEN try_cast(raw_value AS DECIMAL(13,5)) IS NULL
            WHEN 'decimal(14,5)' THEN try_cast(raw_value AS DECIMAL(14,5)) IS NULL END THEN 'overflow' END AS problem,
        raw_value
    FROM cells JOIN declared USING (dataset, name) WHERE problem IS NOT NULL
    UNION ALL
    SELECT delivery_id, dataset, line_no, '', 'malformed', NULL FROM data_lines WHERE usable AND NOT well_formed),
good_lines AS (
    SELECT *, map(names, [rtrim(f, ' ') FOR f IN fields]) AS record
    FROM data_lines ANTI JOIN field_errors USING (delivery_id, dataset, line_no) WHERE usable AND well_formed)"""

LOADED_LINES = f"""{SURVEY_LINES},
loaded_lines AS (
    SELECT dataset, delivery_id, line_no, record['houseid'] AS houseid, record['personid'] AS personid,
           record['vehid'] AS vehid, record['tdtrpnum'] AS tdtrpnum, record['tdaydate'] AS tdaydate,
           record['hhstate'] AS hhstate, record['trpmiles']::DECIMAL(14,5) AS trpmiles,
           record['epatmpg']::DECIMAL(14,5) AS epatmpg, names
    FROM good_lines QUALIFY row_number() OVER (PARTITION BY dataset, key ORDER BY delivery_id, line_no) = 1)"""

STORED_RECORDS = """
stored_records AS (
    SELECT 'households' AS dataset, [houseid] AS key, tdaydate, hhstate FROM households
    UNION ALL SELECT 'vehicles', [houseid, vehid], tdaydate, hhstate FROM vehicles
    UNION ALL SELECT 'persons', [houseid, personid], tdaydate, hhstate FROM persons
    UNION ALL SELECT 'trips', [houseid, personid, tdtrpnum], tdaydate, hhstate FROM trips)"""
