"""Remote CRM module definitions and the mapping of their fields to mirror table columns."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Field:
    """Mapping between a mirror table column and a remote field.

    ``limit`` is the maximum string length, ``bounds`` is the allowed numeric range, and a
    ``required`` field must not be null; a load rejects records that violate any of these constraints.
    ``initial`` is a SQL expression for the default value of a local field in rows inserted by a pull.
    ``remote``, ``lookup`` and ``headers`` are overrides for fields that don't follow the naming conventions.
    """

    column: str
    limit: int | None = None
    type: str = "string"
    required: bool = False
    bounds: tuple[int, int] | None = None
    initial: str | None = None
    remote: str | None = None
    lookup: str | None = None
    headers: tuple[str, ...] | None = None

    @property
    def remote_name(self) -> str:
        """The field's key in a remote record, e.g. ``First_Name`` for ``first_name``."""
        return self.remote or self.column.title()

    @property
    def lookup_member(self) -> str | None:
        """The key to extract from an ``{id, name}`` lookup; None means the name, falling back to the id."""
        suffix_matches = (
            suffix for suffix in ("id", "name") if self.column.endswith(f"_{suffix}")
        )
        return self.lookup or next(suffix_matches, None)

    @property
    def export_headers(self) -> tuple[str, ...]:
        """The field's column headers in bulk exports, in order of preference."""
        return self.headers or (f"{self.remote_name}.id", self.remote_name)


REMOTE_ID = Field("source_id", 100, remote="id", headers=("Record Id", "Id"))

# The remote key, owner and audit fields that every module has. They are pulled but never pushed.
COMMON_FIELDS = (
    REMOTE_ID,
    Field("owner_id", 100, remote="Owner", headers=("Owner",)),
    Field("owner_name", 255, remote="Owner", headers=("Owner.name",)),
    Field(
        "source_created_time",
        type="timestamp",
        remote="Created_Time",
        headers=("Created Time",),
    ),
    Field(
        "source_modified_time",
        type="timestamp",
        remote="Modified_Time",
        headers=("Modified Time",),
    ),
    Field(
        "source_created_by",
        100,
        remote="Created_By",
        lookup="id",
        headers=("Created By",),
    ),
    Field(
        "source_modified_by",
        100,
        remote="Modified_By",
        lookup="id",
        headers=("Modified By",),
    ),
)

# Metadata columns that the mirror maintains on every table, mapped to their types.
METADATA_COLUMNS = {
    "id": "bigint",
    "custom_fields": "string",
    "sync_status": "string",
    "sync_version": "int",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "deleted_at": "timestamp",
    "last_sync_at": "timestamp",
}


@dataclass(frozen=True)
class Module:
    """A remote record type. ``own`` fields are both pulled and pushed; ``local`` fields are never synced."""

    name: str
    own: tuple[Field, ...]
    local: tuple[Field, ...] = ()

    @property
    def table(self) -> str:
        """The name of the module's mirror table."""
        return self.name.lower()

    @property
    def fields(self) -> tuple[Field, ...]:
        """All fields populated by a pull."""
        return COMMON_FIELDS + self.own

    @property
    def schema(self) -> str:
        """The DDL schema used to create the module's mirror table."""
        column_types = (
            {"id": METADATA_COLUMNS["id"]}
            | {f.column: f.type for f in self.fields + self.local}
            | METADATA_COLUMNS
        )
        return ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> "Module":
        """Build a custom module from a table schema, deriving remote field names from the column names."""
        common_columns = {*METADATA_COLUMNS, *(field.column for field in COMMON_FIELDS)}
        own_fields = (
            Field(c.name, type=c.dataType.simpleString())
            for c in schema
            if c.name not in common_columns
        )
        return cls(name, tuple(own_fields))


def _build_module(
    name: str, *own_fields: Field, local: tuple[Field, ...] = ()
) -> Module:
    return Module(name, own_fields, local)


MONEY_TYPE = "decimal(15,2)"

# Fields that several modules share.
_ACCOUNT_ID = Field("account_id", 100, remote="Account_Name")
_CONTACT_ID = Field("contact_id", 100, remote="Contact_Name")
_DEAL_ID = Field("deal_id", 100, remote="Deal_Name")
_RELATED_TO_ID = Field("related_to_id", 100, remote="What_Id")
_EMAIL = Field("email", 255)
_PHONE = Field("phone", 50)
_WEBSITE = Field("website", 255)
_INDUSTRY = Field("industry", 100)
_REVENUE = Field("annual_revenue", type=MONEY_TYPE)
_LEAD_SOURCE = Field("lead_source", 100)
_OPT_OUT = Field("email_opt_out", type="boolean")
_SUBJECT = Field("subject", 500, required=True)
_OPTIONAL_SUBJECT = Field("subject", 500)
_STATUS = Field("status", 100)
_PRIORITY = Field("priority", 50)
_DUE_DATE = Field("due_date", type="date")
_DESCRIPTION = Field("description")
_PERSON_FIELDS = (
    Field("first_name", 100),
    Field("last_name", 100),
    Field("title", 255),
    _EMAIL,
    _PHONE,
)
_ORDER_FIELDS = (_STATUS, Field("order_date", type="date"), _DUE_DATE)
_TERMS = Field("terms_and_conditions", remote="Terms_and_Conditions")
_SALES_DOCUMENT_FIELDS = (Field("grand_total", type=MONEY_TYPE), _TERMS, _DESCRIPTION)
_SUBTOTAL_FIELDS = (
    Field("sub_total", type=MONEY_TYPE),
    Field("discount", type=MONEY_TYPE),
    Field("tax", type=MONEY_TYPE),
)

# The standard modules, with field names, types and limits as defined by the remote system.
_STANDARD_MODULES = (
    _build_module(
        "Accounts",
        Field("account_name", 255, required=True),
        Field("parent_account_id", 100, remote="Parent_Account"),
        _INDUSTRY,
        _REVENUE,
        _PHONE,
        _WEBSITE,
        Field("billing_street", 500),
        Field("billing_city", 100),
        Field("shipping_street", 500),
        _DESCRIPTION,
    ),
    _build_module(
        "Contacts",
        _ACCOUNT_ID,
        *_PERSON_FIELDS,
        Field("department", 100),
        _LEAD_SOURCE,
        _OPT_OUT,
        Field("mailing_city", 100),
        _DESCRIPTION,
    ),
    _build_module(
        "Leads",
        Field("company", 255),
        *_PERSON_FIELDS,
        _WEBSITE,
        _INDUSTRY,
        _LEAD_SOURCE,
        Field("lead_status", 50),
        _REVENUE,
        Field("number_of_employees", type="int", remote="No_of_Employees"),
        _OPT_OUT,
        Field("city", 100),
        Field("country", 100),
        _DESCRIPTION,
    ),
    _build_module(
        "Deals",
        Field("deal_name", 255, required=True),
        _ACCOUNT_ID,
        _CONTACT_ID,
        Field("stage", 100),
        Field("amount", type=MONEY_TYPE),
        Field("probability", type="decimal(5,2)", bounds=(0, 100)),
        Field("close_date", type="date", remote="Closing_Date"),
        _LEAD_SOURCE,
        _DESCRIPTION,
    ),
    _build_module(
        "Tasks",
        _SUBJECT,
        _DUE_DATE,
        _STATUS,
        _PRIORITY,
        _RELATED_TO_ID,
        Field("related_to_module", 100, remote="$se_module"),
        _DESCRIPTION,
    ),
    _build_module(
        "Events",
        _SUBJECT,
        Field("start_datetime", type="timestamp", remote="Start_DateTime"),
        Field("end_datetime", type="timestamp", remote="End_DateTime"),
        Field("venue", 500),
        Field("all_day", type="boolean", remote="All_day"),
        _DESCRIPTION,
    ),
    _build_module(
        "Calls",
        _SUBJECT,
        Field("call_status", 50),
        Field("call_type", 50),
        Field("call_duration", 50),
        Field("call_start_time", type="timestamp"),
        Field("call_end_time", type="timestamp"),
        Field("contact_id", 100, remote="Who_Id"),
        _RELATED_TO_ID,
        _DESCRIPTION,
    ),
    _build_module(
        "Notes",
        Field("note_title", 500),
        Field("note_content"),
        Field("parent_id", 100),
        Field("parent_module", 100, remote="$se_module"),
    ),
    _build_module(
        "Products",
        Field("product_name", 255, required=True),
        Field("product_code", 100),
        Field("product_active", type="boolean"),
        Field("unit_price", type=MONEY_TYPE),
        Field("tax"),
        Field("manufacturer", 255),
        Field("category", 100),
        _DESCRIPTION,
    ),
    _build_module(
        "Vendors",
        Field("vendor_name", 255, required=True),
        _PHONE,
        _EMAIL,
        _WEBSITE,
        Field("category", 100),
        Field("street", 500),
        Field("city", 100),
        Field("state", 100),
        Field("zip_code", 20),
        Field("country", 100),
        _DESCRIPTION,
    ),
    _build_module(
        "Price_Books",
        Field("price_book_name", 255, required=True),
        Field("active", type="boolean"),
        _DESCRIPTION,
    ),
    _build_module(
        "Quotes",
        _OPTIONAL_SUBJECT,
        _ACCOUNT_ID,
        _CONTACT_ID,
        _DEAL_ID,
        Field("quote_stage", 100),
        Field("quote_date", type="date"),
        Field("valid_until", type="date", remote="Valid_Till"),
        *_SALES_DOCUMENT_FIELDS,
        local=_SUBTOTAL_FIELDS,
    ),
    _build_module(
        "Sales_Orders",
        Field("sales_order_name", 255, required=True, remote="Subject"),
        _ACCOUNT_ID,
        _CONTACT_ID,
        _DEAL_ID,
        Field("quote_id", 100, remote="Quote_Name"),
        *_ORDER_FIELDS,
        *_SALES_DOCUMENT_FIELDS,
        local=(_OPTIONAL_SUBJECT, *_SUBTOTAL_FIELDS),
    ),
    _build_module(
        "Purchase_Orders",
        Field("purchase_order_name", 255, required=True, remote="Subject"),
        Field("vendor_id", 100, remote="Vendor_Name"),
        *_ORDER_FIELDS,
        *_SALES_DOCUMENT_FIELDS,
    ),
    _build_module(
        "Invoices",
        _OPTIONAL_SUBJECT,
        _ACCOUNT_ID,
        _CONTACT_ID,
        _DEAL_ID,
        Field("sales_order_id", 100, remote="Sales_Order"),
        Field("invoice_date", type="date"),
        _DUE_DATE,
        _STATUS,
        *_SALES_DOCUMENT_FIELDS,
        local=(
            Field(
                "invoice_name",
                255,
                required=True,
                initial="coalesce(left(subject, 255), source_id)",
            ),
            *_SUBTOTAL_FIELDS,
            Field("balance_due", type=MONEY_TYPE),
        ),
    ),
    _build_module(
        "Campaigns",
        Field("campaign_name", 255, required=True),
        Field("campaign_type", 100, remote="Type"),
        _STATUS,
        Field("start_date", type="date"),
        Field("end_date", type="date"),
        Field("expected_revenue", type=MONEY_TYPE),
        Field("actual_cost", type=MONEY_TYPE),
        _DESCRIPTION,
    ),
    _build_module(
        "Cases",
        _SUBJECT,
        _ACCOUNT_ID,
        _CONTACT_ID,
        _STATUS,
        _PRIORITY,
        Field("case_origin", 100),
        Field("case_reason", 100),
        Field("internal_comments"),
        _DESCRIPTION,
    ),
    _build_module(
        "Solutions",
        Field("solution_title", 255, required=True),
        Field("solution_number", 100),
        _STATUS,
        Field("question"),
        Field("answer"),
    ),
)

MODULES = {module.table: module for module in _STANDARD_MODULES}

# The tables that jobs process by default.
MIRROR_TABLES = ("accounts", "contacts", "leads", "deals")

# Sales document tables, which are excluded from the regular sync.
SALES_TABLES = ("quotes", "sales_orders", "invoices")

ModuleSelection = Iterable[str | Module]


def resolve(module: str | Module) -> Module:
    """Look up a standard module by table name. A ``Module`` instance is returned unchanged."""
    if isinstance(module, Module):
        return module
    if module not in MODULES:
        raise ValueError(
            f"unknown module {module!r}; the standard ones are {', '.join(MODULES)}"
        )
    return MODULES[module]


def resolve_modules(modules: ModuleSelection) -> list[Module]:
    """Resolve and deduplicate the selected modules. A single name is treated as a one-element list."""
    selected = [modules] if isinstance(modules, str) else list(modules)
    if not selected:
        raise ValueError("no module chosen")
    return list(dict.fromkeys(map(resolve, selected)))
