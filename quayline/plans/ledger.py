"""The ledger dataset: a multi-tenant billing system and its warehouse.

``src_*`` tables hold the current source data and ``wh_*`` tables its warehouse copy.
``landed_payments`` and ``staged_records`` hold extracted data awaiting load, and ``*_docs`` are
the document collections. ``check_catalog`` and ``measurement_log`` are used by the health check.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame

from quayline.model import LINEAGE_COLUMNS, Entity, Run
from quayline.sources.dataset import Dataset

# The dataset's snapshot timestamp and its last complete day.
AS_OF = datetime(2024, 1, 31)
LAST_DAY = date(2024, 1, 30)

RUN = Run("run-1", "job-1", AS_OF)

# Initial watermarks, used when the target is empty.
DEFAULT_KEY_WATERMARK = -1
DEFAULT_TIME_WATERMARK = datetime(2023, 12, 1)

SOURCE_SERVER = "erp-01"
TARGET_SERVER = "warehouse"

_BILLING_SOURCE = {
    "system": "ledger",
    "server": SOURCE_SERVER,
    "database": "billing",
    "schema": "dbo",
}

PAYMENTS = Entity(
    "payments",
    {
        "payment_id": "bigint",
        "tenant_db": "string",
        "account_id": "bigint",
        "status": "string",
        "amount": "decimal(18,2)",
        "fx_rate": "double",
        "confirmed": "boolean",
        "value_date": "date",
        "memo": "string",
        "created_at": "timestamp",
        "modified_at": "timestamp",
    },
    key="payment_id",
    table="wh_payments",
    **_BILLING_SOURCE,
)

ACCOUNTS = Entity(
    "accounts",
    {
        "account_id": "bigint",
        "tenant_db": "string",
        "holder_name": "string",
        "country": "string",
        "balance": "decimal(38,10)",
        "ledger_ref": "bigint",
        "active": "boolean",
        "modified_at": "timestamp",
    },
    key="account_id",
    table="wh_accounts",
    **_BILLING_SOURCE,
)

SHIPMENTS = Entity("shipments", file_type="json", key="object_id")
CLAIMS = Entity("claims", file_type="json", key="object_id")
TICKETS = Entity("tickets", file_type="json", key="object_id")


def landed_payments(dataset: Dataset) -> DataFrame:
    """Read landed payments with an explicit schema in which payment and lineage columns are strings."""
    string_columns_ddl = ", ".join(
        f"{name} string" for name in [*PAYMENTS.columns, *LINEAGE_COLUMNS]
    )
    return dataset.read(
        "landed_payments", f"record_id bigint, {string_columns_ddl}, iteration int"
    )
