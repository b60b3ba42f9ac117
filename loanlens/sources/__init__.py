"""Reading landed tables and publishing layered tables."""

from loanlens.sources.inputs import (
    read_app_status_feed,
    read_credit_app_raw,
    read_crm_extract_lines,
    read_store_branch,
    scan_applications,
)
from loanlens.sources.lake import Lake

__all__ = [
    "Lake",
    "read_app_status_feed",
    "read_credit_app_raw",
    "read_crm_extract_lines",
    "read_store_branch",
    "scan_applications",
]
