"""Household travel and energy analytics on Apache Spark."""

from milewatt.assumptions import CORRECTED, STUDY, Assumptions
from milewatt.sources.tables import Tables

__all__ = ["CORRECTED", "STUDY", "Assumptions", "Tables"]
