"""Sources: CSV landing folders, existing tables and the landing-zone line tables."""

from feedkeep.sources.csv import csv_infer_schema, csv_scan
from feedkeep.sources.tables import path_exists, table_scan
from feedkeep.sources.landing import LandingTables

__all__ = ["csv_infer_schema", "csv_scan", "path_exists", "table_scan", "LandingTables"]
