"""Fuel, electricity and CO2 calculations.

Miles are summed and compared as decimals, so that a day of exactly 20 miles is within a 20-mile range. Doubles are
used from the first division onward, because Spark would limit decimal products to six decimal places.
"""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from milewatt.assumptions import STUDY, Assumptions

KG_PER_MT = 1e9


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return 100 * ratio(part, total)


def fuel_gallons(miles: Column, mpg: Column) -> Column:
    """Return the gallons of gasoline consumed over a distance, or null if ``mpg`` is zero."""
    return ratio(miles, mpg)


def gasoline_co2_kg(gallons: Column, assumptions: Assumptions = STUDY) -> Column:
    """Return the CO2 emissions from burning gasoline, in kilograms."""
    return gallons * assumptions.co2_kg_per_gallon


def gasoline_co2_mt(gallons: Column, assumptions: Assumptions = STUDY) -> Column:
    """Return the CO2 emissions from burning gasoline, in million metric tons."""
    return gasoline_co2_kg(gallons, assumptions) / KG_PER_MT


def electric_kwh(displaced_gallons: Column, assumptions: Assumptions = STUDY) -> Column:
    """Convert gallons of gasoline to the kWh needed to drive the same distance."""
    return displaced_gallons / assumptions.gallons_per_kwh


def charging_co2_mt(kwh: Column, intensity: Column) -> Column:
    """Return the CO2 from electricity generation, in million metric tons. ``intensity`` is in Mt per million kWh."""
    return kwh * intensity / 1e6
