"""Small synthetic tables of edge cases: nulls, sentinel codes, ties, orphaned foreign keys and malformed lines."""

import csv
import io
import random
from datetime import datetime, timedelta

from milewatt.sources.schemas import SCHEMAS, SURVEY_TABLES
from tests.support import make_file_lines, make_records

MONTHS = [
    "200803",
    "200808",
    "200810",
    "200810",
    "200810",
    "200812",
    "200902",
    "200813",
    "200905",
    "-9",
    "",
    None,
]
MILES = [
    0.00001,
    0.11111,
    4.99999,
    5,
    5,
    10,
    15,
    20,
    20.00001,
    40,
    84,
    99.99999,
    100,
    300,
    9000,
    0,
    -1,
    -9,
    None,
]
CLOCK_TIMES = [
    "0000",
    "0700",
    "0700",
    "0730",
    "0759",
    "0830",
    "0859",
    "1200",
    "2000",
    "2359",
]
CLOCK_TIMES += ["2400", "1275", "700", "", None]
PLACES = ["01", "01", "11", "41", "-8", "", None]
VEHICLE_CODES = ["01", "01", "01", "02", "02", "03", "00", "1", "XX", "-1", "", None]
HOUSEHOLD_POOLS = {
    "tdaydate": MONTHS,
    "hhstate": ["AA", "AA", "BB", "aa", "", None],
    "census_r": ["01", "02", "02", "-9", None],
    "urbrur": ["01", "01", "02", "02", "-9", None],
    "homeown": ["01", "02"],
    "travday": ["01", "02", "03"],
    "hh_cbsa": ["10000", "10000", "10000", "20000", "-1", "", None],
    "hhfaminc": ["01", "02", "18", "-7", "", None],
    "wrkcount": [0, 1, 2, 2, -9, None],
    "hhvehcnt": [0, 1, 2, 3, None],
}
NUMBER_TEXTS = ["1", "-9", " 2 ", "+3", "007"] * 8 + [
    "2.5",
    "1e1",
    ".5",
    "5.",
    "",
    " ",
    "nan",
    "1,0",
    "99999999999",
]
CODE_TEXTS = ["01", "AA", "AA  ", "", "é'", 'Z"', "a,", " b"] * 5 + ["ABC", "x" * 3000]


def _sample_fields(rng: random.Random, pools: dict[str, list]) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _generate_survey_tables(rng: random.Random) -> dict[str, list[dict]]:
    tables = {table.name: [] for table in SURVEY_TABLES}
    for i in range(150):
        household = {"houseid": f"{i:08d}", **_sample_fields(rng, HOUSEHOLD_POOLS)}

        def maybe_perturb(household: dict = household) -> dict:
            return (
                household
                if rng.random() < 0.9
                else {**household, **_sample_fields(rng, HOUSEHOLD_POOLS)}
            )

        if i % 13 != 5:
            weights = [
                0.5,
                10.0,
                250.0,
                77.7,
                3.0,
                40.0,
                0.0,
                -9.0,
                float("nan"),
                float("inf"),
                None,
            ]
            pools = {
                "wthhfin": weights,
                "hhsize": [1, 2, 2, 4, 0, -8, None],
                "varstrat": [1, 2, 3, None],
            }
            tables["households"].append({**household, **_sample_fields(rng, pools)})
        for vehid in rng.sample(
            ["01", "02", "03", "00", "1", "XX", "-1"], rng.randint(0, 7)
        ):
            pools = {
                "epatmpg": [10, 20, 20, 25.5, 48.33333, 0.5, 0, -9, None],
                "vehtype": ["001", "004", "", None],
                "vehyear": [1999, 2005.75, 0.5, -8, None],
                "vehage": [3, 10, -9, None],
                "hybrid": ["01", "02", None],
                "makecode": ["01", "1", "XX", None],
                "modlcode": ["001", "002", "-8", ""],
                "gscost": [3.25, 0, -9, None],
                "hhsize": [1, 2, 2.5, None],
            }
            tables["vehicles"].append(
                {**maybe_perturb(), "vehid": vehid, **_sample_fields(rng, pools)}
            )
        for personid in ("01", "02", "1"):
            if rng.random() < 0.8:
                pools = {
                    "wtperfin": [1, 20.5, 300, 0, -9, None],
                    "driver": ["01", "02", None],
                }
                tables["persons"].append(
                    {
                        **maybe_perturb(),
                        "personid": personid,
                        **_sample_fields(rng, pools),
                    }
                )
            trip_numbers = [
                "01",
                "02",
                "03",
                "04",
                "05",
                "9",
                "10",
                "",
                "x",
                "100000000001",
                "100000000002",
            ]
            for tdtrpnum in rng.sample(trip_numbers, rng.choice([0, 1, 2, 4, 9])):
                pools = {
                    "vehid": VEHICLE_CODES,
                    "trpmiles": MILES,
                    "strttime": CLOCK_TIMES,
                    "endtime": CLOCK_TIMES,
                    "whyfrom": PLACES,
                    "whyto": PLACES,
                    "trptrans": ["01", "01", "23", "09", "-7", "", None],
                    "trvlcmin": [5, 30, 99999, -9, None],
                    "drvr_flg": ["01", "02", None],
                    "wttrdfin": [
                        "12.5",
                        " 3 ",
                        "1e2",
                        "0",
                        "-9",
                        "nan",
                        "inf",
                        "1e999",
                        "n/a",
                        "",
                        None,
                    ],
                    "hhsize": ["2", "02", "2.00", "1", "-8", "inf", "two", "", None],
                }
                tables["trips"].append(
                    {
                        **maybe_perturb(),
                        "personid": personid,
                        "tdtrpnum": tdtrpnum,
                        **_sample_fields(rng, pools),
                    }
                )
    return tables


def _generate_series(rng: random.Random, codes: list[str]) -> list[dict]:
    rows = []
    for msn in codes:
        for year in (2007, 2008, 2009, 2013, 2014):
            for month in range(1, 14):
                typical_values = [round(rng.uniform(20, 900), 3)]
                edge_cases = [[], [None], [0], [-4.5], [None, 7], [3, 500.125]]
                values = (
                    typical_values
                    if year == 2007 or rng.random() < 0.85
                    else rng.choice(edge_cases)
                )
                rows += [
                    {"msn": msn, "yyyymm": year * 100 + month, "value": value}
                    for value in values
                ]
        rows += make_records(
            "msn yyyymm value",
            (msn, 200800, 1),
            (msn, 200814, 2),
            (msn, 9901, 3),
            (msn, 13, 4),
        )
    return rows


def _csv_line(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_survey_file(
    rng: random.Random, delivery_id: int, dataset: str
) -> list[dict]:
    """Generate a file's lines. Deliveries 1 and 2 are valid (2 lacks a file); 5 onwards also have header edge cases."""
    key_columns = list(SCHEMAS[dataset].key)
    measure = {
        "households": "hhsize",
        "vehicles": "epatmpg",
        "persons": "r_age",
        "trips": "trpmiles",
    }[dataset]
    columns = [
        *key_columns,
        "tdaydate",
        "hhstate",
        measure,
        *(["vehid"] if dataset == "trips" else []),
    ]
    columns += {5: ["colour", "Zone"], 6: ["hhstate"], 7: [key_columns[-1]]}.get(
        delivery_id, []
    )
    if delivery_id == 8:
        columns.remove(key_columns[-1])
    rng.shuffle(columns)
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    lines = [
        _csv_line(
            [rng.choice([name, name.upper(), f" {name} "]) for name in columns], quoting
        )
    ]
    for i in range(0 if delivery_id == 11 else 25):
        row = {
            "houseid": f"{i + 140:08d}",
            "tdaydate": "200810",
            "hhstate": "AA",
            measure: "20",
        }
        if delivery_id > 2:
            ids = [f"{rng.randrange(130, 170):08d}"] * 5 + ["00000001 ", ""]
            row |= _sample_fields(
                rng, {"houseid": ids, "hhstate": CODE_TEXTS, measure: NUMBER_TEXTS}
            )
        line = _csv_line([row.get(name, "01") for name in columns], quoting)
        malformed_lines = [
            "",
            line + ",1",
            line.rpartition(",")[0],
            '"' + line,
            lines[0],
        ]
        lines.append(
            rng.choice(malformed_lines)
            if delivery_id > 2 and rng.random() < 0.15
            else line
        )
    if delivery_id == 10:
        lines[0] = '"houseid'
    return make_file_lines(dataset, lines, delivery_id=delivery_id)[delivery_id == 9 :]


def _generate_energy_file(rng: random.Random, dataset: str, code: str) -> list[dict]:
    pools = {
        "msn": [code] * 4 + [code.lower(), f"{code} ", "NEW", "", "ELEVENCHARS"],
        "yyyymm": [
            "200803",
            "200813",
            " 201601 ",
            "+200902",
            "2008-10",
            "",
            "99999999999",
        ],
        "value": [
            "1.2345",
            "-0.0125",
            "1e3",
            " 17.5 ",
            "Not Available",
            "",
            "nan",
            "inf",
            "1,204.5",
            "1e12",
        ],
        "column_order": ["1", "2", "4", " 7", "n/a"],
        "description": ["Carbon, all", 'So-called "green" CO₂', "d" * 128, "d" * 129],
        "unit": ["Mt", "", "u" * 65],
    }
    lines = [
        _csv_line(list(_sample_fields(rng, pools).values()), csv.QUOTE_MINIMAL)
        for _ in range(80)
    ]
    lines += ["", "a,1,2,3,4", 'a,1,2,3,4,"5']
    return make_file_lines(
        dataset, ["any,header", f"{code},200810,150.5,1,Carbon,Mt", *lines]
    )


def _generate_trip_updates(rng: random.Random, trips: list[dict]) -> list[dict]:
    new_trips = [
        {"houseid": "00000003", "personid": "07", "tdtrpnum": str(i)} for i in range(20)
    ]
    target_trips = rng.sample(trips, 120) + new_trips
    updates = []
    for update_id in range(300):
        trip = rng.choice(target_trips)
        edited_at = datetime(2008, 3, 8, 23, 30) + timedelta(
            hours=rng.choice([0, 0, 1, 3, 30])
        )
        delays = [
            timedelta(hours=-2),
            timedelta(hours=168),
            timedelta(hours=168, microseconds=1),
            timedelta(days=40),
        ]
        updates.append(
            {
                "update_id": update_id,
                "edited_at": edited_at,
                "received_at": edited_at + rng.choice(delays),
                "tdaydate": rng.choice(
                    [trip.get("tdaydate"), trip.get("tdaydate"), "200810", None]
                ),
                **{name: trip[name] for name in ("houseid", "personid", "tdtrpnum")},
                **_sample_fields(
                    rng,
                    {
                        "op": ["put", "put", "delete", "DELETE"],
                        "vehid": VEHICLE_CODES,
                        "trpmiles": MILES,
                    },
                ),
            }
        )
    updates += rng.choices(updates, k=60)
    return rng.sample(updates, len(updates))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only the primary key constraints are guaranteed to hold."""
    rng = random.Random(seed)
    survey = _generate_survey_tables(rng)
    codes = {
        "electric_co2": ["TXEIEUS", "NNEIEUS", "txeieus"],
        "transport_co2": ["TEACEUS", "TEACEUS2"],
        "generation": ["ELETPUS", "NUETPUS", "NGETPUS", "WYETPUS", "TXEIEUS"],
    }
    files = [
        (delivery_id, table.name)
        for delivery_id in range(1, 12)
        for table in SURVEY_TABLES
    ]
    files.remove((2, "persons"))
    totals = {
        "census_r": [600, 400, 50],
        "urbrur": [700, 300],
        "homeown": [450, 550],
        "travday": [500, 500, 0],
    }
    return {
        **survey,
        **{dataset: _generate_series(rng, series) for dataset, series in codes.items()},
        "survey_lines": [
            line for file in files for line in _generate_survey_file(rng, *file)
        ],
        "energy_lines": [
            line
            for dataset, series in codes.items()
            for line in _generate_energy_file(rng, dataset, series[0])
        ],
        "trip_updates": _generate_trip_updates(rng, survey["trips"]),
        "control_totals": [
            {"margin": margin, "category": f"{category:02d}", "total_households": total}
            for margin, category_totals in totals.items()
            for category, total in enumerate(category_totals, 1)
        ],
    }
