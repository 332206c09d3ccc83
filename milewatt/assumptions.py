"""Constants and modelling assumptions used by the analyses."""

from dataclasses import dataclass

# Daily distances and electric ranges that the study reports on, in miles.
DISTANCE_THRESHOLDS = tuple(range(5, 101, 5))
PLUGIN_RANGES = (20, 40, 60)
BATTERY_RANGES = (84, 107, 208, 270)

# Energy series codes: CO2 in million metric tons (Mt), generation in million kWh.
TRANSPORT_CO2 = "TEACEUS"
POWER_CO2 = "TXEIEUS"
GAS_POWER_CO2 = "NNEIEUS"
TOTAL_GENERATION = "ELETPUS"
NUCLEAR_GAS_WIND = ("NUETPUS", "NGETPUS", "WYETPUS")

# Reference year of the nuclear, gas and wind generation mix, and the offset from travel month code to grid month code.
MIX_YEAR = 2014
MIX_MONTH_OFFSET = 598

# Day counts for months where the study differs from the calendar.
STUDY_MONTH_LENGTHS = {200808: 30, 200809: 31, 200810: 30, 200811: 31, 200812: 30}


@dataclass(frozen=True)
class Assumptions:
    """Parameters of the emission analyses. The defaults reproduce the study's results, including its simplifications.

    Attributes:
        national_households: Number of households that each monthly sample represents.
        co2_kg_per_gallon: CO2 from burning one gallon of gasoline.
        gallons_per_kwh: Conversion factor from miles per gallon to miles per kWh.
        first_month: First study month, as YYYYMM.
        last_month: Last study month, as YYYYMM.
        calendar_days: Use calendar month lengths instead of ``STUDY_MONTH_LENGTHS``.
        exact_factor: Keep the fractional part of the households-per-respondent factor.
        drop_missing_codes: Exclude non-positive miles and fuel economy. The study includes these
            missing-value codes in its sums and means.
        charge_first_miles: Count a plug-in hybrid's electricity use for in-range miles on days that exceed its
            range. The study counts no energy for these miles.
    """

    national_households: int = 117_538_000
    co2_kg_per_gallon: float = 8.887
    gallons_per_kwh: float = 0.090634441
    first_month: int = 200803
    last_month: int = 200904
    calendar_days: bool = False
    exact_factor: bool = False
    drop_missing_codes: bool = False
    charge_first_miles: bool = False

    def __post_init__(self) -> None:
        if (
            not 100001 <= self.first_month <= self.last_month <= 999912
            or not self.months
        ):
            raise ValueError(
                f"{self.first_month} to {self.last_month} is not a span of YYYYMM months"
            )

    @property
    def months(self) -> list[int]:
        """The calendar months of the study, as YYYYMM."""
        return [
            code
            for code in range(self.first_month, self.last_month + 1)
            if 1 <= code % 100 <= 12
        ]


STUDY = Assumptions()
CORRECTED = Assumptions(
    calendar_days=True,
    exact_factor=True,
    drop_missing_codes=True,
    charge_first_miles=True,
)
