"""Schema definitions for every table: columns, data types, maximum string lengths and primary keys."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the optional maximum length of a string column, in characters."""

    name: str
    data_type: str
    width: int | None = None

    @property
    def is_text(self) -> bool:
        """Whether this is a string column."""
        return self.data_type == "string"


@dataclass(frozen=True)
class TableSchema:
    """A table's columns in storage order and its optional primary key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]


def _string_fields(width: int | None, names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "string", width) for name in names.split())


def _typed_fields(data_type: str, names: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name in names.split())


def _numbered_names(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(1, count + 1))


# Household attributes, which appear with the same types in all four travel tables.
_HOUSEHOLD_FIELDS = (
    _string_fields(8, "houseid tdaydate")
    + _string_fields(
        2,
        "hhstate hhstfips census_r census_d urbrur cdivmsar msacat msasize rail urban urbansize hbhur",
    )
    + _string_fields(
        2,
        "hbhtnrnt hthtnrnt travday hhfaminc homeown hometype hh_hisp hh_race lif_cyc flag100",
    )
    + _string_fields(5, "hh_cbsa hbppopdn htppopdn hbresdn htresdn")
    + _string_fields(4, "hhc_msa hteempdn")
)

# Person attributes, denormalized from persons into trips.
_PERSON_FIELDS = (
    *_string_fields(
        2,
        "personid driver educ frsthm hhresp outoftwn prmact proxy r_sex useintst usepubtr worker",
    ),
    *_typed_fields("decimal(6,2)", "r_age"),
)


def _build_travel_schema(
    name: str, key: str, *field_groups: tuple[Field, ...]
) -> TableSchema:
    """Build a travel table schema with the key columns first and the remaining columns sorted by name."""
    fields = {
        field.name: field
        for group in (_HOUSEHOLD_FIELDS, *field_groups)
        for field in group
    }
    key_columns = key.split()
    column_order = key_columns + sorted(fields.keys() - key_columns)
    return TableSchema(
        name, tuple(fields[column] for column in column_order), tuple(key_columns)
    )


HOUSEHOLDS = _build_travel_schema(
    "households",
    "houseid",
    _string_fields(2, "cnttdhh hhresp scresp hhrelatd"),
    _typed_fields(
        "smallint", "hhsize numadlt drvrcnt wrkcount hhvehcnt varstrat resp_cnt"
    ),
    _typed_fields("double", "wthhfin"),
)

VEHICLES = _build_travel_schema(
    "vehicles",
    "houseid vehid",
    _string_fields(
        2,
        "vehid makecode hybrid personid whomain vehcomm best_edt best_flg best_out epatmpgf",
    ),
    _string_fields(3, "modlcode vehtype"),
    _typed_fields("decimal(6,2)", "vehyear"),
    _typed_fields(
        "decimal(10,2)",
        "hhsize numadlt drvrcnt wrkcount hhvehcnt eiadmpg fueltype gscost gsyrgal gstotcst vehage",
    ),
    _typed_fields("decimal(11,5)", "od_read"),
    _typed_fields("decimal(14,5)", "epatmpg annmiles bestmile vehownmo wthhfin"),
)

PERSONS = _build_travel_schema(
    "persons",
    "houseid personid",
    _PERSON_FIELDS,
    # Response codes for health, school, work, opinion and other questions.
    _string_fields(
        2,
        "condnigh condpub condride condrive condspec condtax condtrav medcond medcond6",
    ),
    _string_fields(
        2,
        "disttosc grade schcare schcrim schdist schspd schtraf schtrn1 schtrn2 schtyp schwthr",
    ),
    _string_fields(
        2,
        "flextime fxdwkpl gt1jblwk occat payprof self_emp wkftpt wkrmhm wkstfips wrktrans",
    ),
    _string_fields(2, "dtacdt dtconj dtcost dtrage dtran dtwalk issue moroften"),
    _string_fields(
        2, "borninus diary everdrov outcntry r_relat sameplc webuse yrmlcap"
    ),
    _string_fields(8, "wrktime"),
    _typed_fields(
        "decimal(6,2)",
        "timetosc timetowk deliver mcused nwalktrp ptused purchase toscsize wkfmhmxx",
    ),
    _typed_fields("decimal(10,2)", "hhsize numadlt drvrcnt wrkcount hhvehcnt varstrat"),
    _typed_fields(
        "decimal(10,2)",
        "cnttdtr disttowk yearmile carrode fmscsize lsttrday nbiketrp yrtous",
    ),
    _typed_fields("decimal(13,5)", "wtperfin"),
    _typed_fields("decimal(14,5)", "gcdwork sfwgt"),
)

TRIPS = _build_travel_schema(
    "trips",
    "houseid personid tdtrpnum",
    _PERSON_FIELDS,
    _string_fields(
        2, "vehid drvr_flg whodrove whyfrom whyto whytrp1s whytrp90 trptrans"
    ),
    _string_fields(
        2,
        "awayhome drop_prk hhmemdrv intstate paytoll psgr_flg pubtrans tdwknd trphhveh",
    ),
    # Transit access and egress modes, and the household members on the trip.
    _string_fields(2, _numbered_names("tracc", 5)),
    _string_fields(2, _numbered_names("tregr", 5)),
    _string_fields(2, _numbered_names("ontd_p", 15)),
    _string_fields(3, "vehtype"),
    _string_fields(4, "strttime endtime"),
    _string_fields(8, "hhsize trippurp"),
    _string_fields(12, "tdtrpnum tdcaseid"),
    _string_fields(15, "wttrdfin"),
    _typed_fields("decimal(6,2)", "trpaccmp"),
    _typed_fields(
        "decimal(10,2)",
        "numadlt drvrcnt hhvehcnt dweltime gasprice tregrtm hh_ontd nonhhcnt numontrp trphhacc",
    ),
    _typed_fields(
        "decimal(14,5)", "wrkcount trpmiles vmt_mile trvlcmin trvl_min tracctm trwaittm"
    ),
)

SURVEY_TABLES = (HOUSEHOLDS, VEHICLES, PERSONS, TRIPS)

SERIES_VALUE_TYPE = "decimal(12,3)"
SERIES_TABLES = tuple(
    TableSchema(
        name,
        _string_fields(10, "msn")
        + _typed_fields("int", "yyyymm")
        + _typed_fields(SERIES_VALUE_TYPE, "value"),
    )
    for name in ("electric_co2", "transport_co2", "generation")
)

ENERGY_CATALOG = TableSchema(
    "energy_catalog",
    _string_fields(10, "msn")
    + _typed_fields("int", "column_order")
    + _string_fields(128, "description")
    + _string_fields(64, "unit"),
)

STUDY_TABLES = (*SURVEY_TABLES, *SERIES_TABLES, ENERGY_CATALOG)

_LINE_FIELDS = (
    _string_fields(None, "dataset")
    + _typed_fields("bigint", "line_no")
    + _string_fields(None, "line_text")
)
ENERGY_LINES = TableSchema("energy_lines", _LINE_FIELDS, ("dataset", "line_no"))
SURVEY_LINES = TableSchema(
    "survey_lines",
    _typed_fields("bigint", "delivery_id") + _LINE_FIELDS,
    ("delivery_id", *ENERGY_LINES.key),
)

TRIP_UPDATES = TableSchema(
    "trip_updates",
    _typed_fields("bigint", "update_id")
    + _typed_fields("timestamp_ntz", "edited_at received_at")
    + _string_fields(None, "op houseid personid tdtrpnum vehid tdaydate")
    + _typed_fields("decimal(14,5)", "trpmiles")
    + _string_fields(None, "remark"),
)

CONTROL_TOTALS = TableSchema(
    "control_totals",
    _string_fields(None, "margin category")
    + _typed_fields("bigint", "total_households"),
    ("margin", "category"),
)

SCHEMAS = {
    table.name: table
    for table in (
        *STUDY_TABLES,
        SURVEY_LINES,
        ENERGY_LINES,
        TRIP_UPDATES,
        CONTROL_TOTALS,
    )
}
