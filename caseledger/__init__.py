"""Load regional case reports into validated tables and analyse them with Apache Spark."""

from caseledger.plans.cohorts import Cohort
from caseledger.plans.reports import Level, ReportRequest, case_report
from caseledger.plans.shares import case_shares
from caseledger.schema import ForeignKey, Table
from caseledger.sources.database import Database, open_tables

__all__ = [
    "Cohort",
    "Database",
    "ForeignKey",
    "Level",
    "ReportRequest",
    "Table",
    "case_report",
    "case_shares",
    "open_tables",
]
