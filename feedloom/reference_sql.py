"""Reference SQL of the queries that have one, by query name."""

from feedloom.plans.catalog_queries import EXTRACT_IDS_SQL, MASK_DOMAINS_SQL
from feedloom.plans.run_queries import LATE_ARRIVALS_SQL, LOAD_BASELINE_STATE_SQL

ORACLE_SQL: dict[str, str] = {
    "extract_ids": EXTRACT_IDS_SQL,
    "mask_domains": MASK_DOMAINS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "load_baseline_state": LOAD_BASELINE_STATE_SQL,
}
