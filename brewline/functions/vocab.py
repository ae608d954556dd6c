"""Business vocabulary of the sales extracts.

These are the fixed values the cleaning rules recognise. They are data, not
logic: callers may pass their own lists to the functions that use them.
"""

from __future__ import annotations

# Date layouts found in the ERP extracts (billing, customer and material
# dates), tried in this order; the first one that yields a valid date wins.
ERP_DATE_FORMATS = ("yyyyMMdd", "dd.MM.yyyy", "yyyy-MM-dd")

# Date layouts of the holiday calendar, tried in this order.
CALENDAR_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Date layout of the distributor workbooks' contract date.
WORKBOOK_DATE_FORMAT = "dd/MM/yyyy"

# Exact texts that mean "no tax amount" in the billing extract.
TAX_NULL_TOKENS = ("#N/A", "NULL", "-", "n/a", "")

# Currency spellings (after trim and upper case) that all mean Sri Lankan rupees.
RUPEE_ALIASES = ("LKR", "RS.")
RUPEE_CODE = "LKR"

# Flag spellings (after trim and upper case) read as true and as false.
TRUE_TOKENS = ("YES", "Y", "TRUE", "1")
FALSE_TOKENS = ("NO", "N", "FALSE", "0")

# Region spellings (after trim and upper case) and the province they mean.
REGION_SYNONYMS = {
    "N CENTRAL": "North Central",
    "NORTH CENTRAL": "North Central",
    "NORTH-CENTRAL": "North Central",
    "N. WESTERN": "North Western",
    "NORTH WESTERN": "North Western",
    "NORTH-WESTERN": "North Western",
    "NORTHWESTERN": "North Western",
    "SABARAGAMUVA": "Sabaragamuwa",
    "SABARAGAMUWA": "Sabaragamuwa",
    "UVA": "Uva",
    "UWA": "Uva",
    "WESTERN": "Western",
    "WESTERN PROVINCE": "Western",
    "WESTERN PROV.": "Western",
    "CENTRAL": "Central",
    "EASTERN": "Eastern",
    "NORTHERN": "Northern",
    "SOUTHERN": "Southern",
}

# Width of a material number once zero-padded.
MATERIAL_KEY_WIDTH = 18

# Offset assumed for field-app capture times that carry none (Sri Lanka time).
DEFAULT_CAPTURE_OFFSET = "+05:30"

# Billing types: invoices and credit memos.
INVOICE_TYPE = "F2"
CREDIT_MEMO_TYPE = "G2"

# Test rows planted in production extracts: this customer with this quantity.
TEST_CUSTOMER = "ZZTEST0001"
TEST_QUANTITY = 9999

# Deletion marker of the customer master.
DELETED_MARKER = "X"

# Sync status of field orders not yet confirmed by the device.
PENDING_STATUS = "PENDING"

# The dimension member that unresolved customer keys are pointed at.
UNKNOWN_OUTLET_ID = "UNKNOWN"
UNKNOWN_OUTLET_NAME = "Unknown/Unresolved Outlet"
UNKNOWN_OUTLET_PLACE = "Unknown"

# Orphan reasons, tested in this order against the customer key.
NULL_CUSTOMER_REASON = "NULL_CUSTOMER_ID"
PLACEHOLDER_CUSTOMER = "0000000000"
PLACEHOLDER_CUSTOMER_REASON = "PLACEHOLDER_CUSTOMER_ID"
INVALID_CUSTOMER = "#"
INVALID_CUSTOMER_REASON = "INVALID_CUSTOMER_ID"
MISSING_CUSTOMER_REASON = "CUSTOMER_NOT_IN_MASTER_DATA"

# Workbook layout: the header row, and key prefixes of report (non-data) rows.
WORKBOOK_HEADER_ROW = 5
REPORT_ROW_PREFIXES = ("TOTAL", "Source:")
