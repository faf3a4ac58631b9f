"""The retail star model, declared as data.

Each entity dimension is one distinct tuple of *all* its cleaned attributes.  The
attribute order below fixes the natural-key hash, and the hash order fixes the
surrogate ids, so it must not change.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """An entity dimension: its table, id column, natural-key column and attributes.

    ``attributes`` pairs each cleaned raw column with its name in the dimension.
    """

    name: str
    table: str
    id_column: str
    key_column: str
    attributes: tuple[tuple[str, str], ...]

    @property
    def raw_columns(self) -> list[str]:
        return [raw for raw, _ in self.attributes]

    @property
    def columns(self) -> list[str]:
        return [dim for _, dim in self.attributes]


CUSTOMER = Entity(
    "customer",
    "dim_customer",
    "customer_id",
    "customer_nk",
    (
        ("customer_first_name", "first_name"),
        ("customer_last_name", "last_name"),
        ("customer_age", "age"),
        ("customer_email", "email"),
        ("customer_country", "country"),
        ("customer_postal_code", "postal_code"),
        ("customer_pet_type", "pet_type"),
        ("customer_pet_name", "pet_name"),
        ("customer_pet_breed", "pet_breed"),
        ("pet_category", "pet_category"),
    ),
)

SELLER = Entity(
    "seller",
    "dim_seller",
    "seller_id",
    "seller_nk",
    (
        ("seller_first_name", "first_name"),
        ("seller_last_name", "last_name"),
        ("seller_email", "email"),
        ("seller_country", "country"),
        ("seller_postal_code", "postal_code"),
    ),
)

PRODUCT = Entity(
    "product",
    "dim_product",
    "product_id",
    "product_nk",
    (
        ("product_name", "name"),
        ("product_category", "category"),
        ("product_price", "price"),
        ("product_quantity", "quantity"),
        ("product_weight", "weight"),
        ("product_color", "color"),
        ("product_size", "size"),
        ("product_brand", "brand"),
        ("product_material", "material"),
        ("product_description", "description"),
        ("product_rating", "rating"),
        ("product_reviews", "reviews"),
        ("release_date_parsed", "release_date"),
        ("expiry_date_parsed", "expiry_date"),
    ),
)

STORE = Entity(
    "store",
    "dim_store",
    "store_id",
    "store_nk",
    (
        ("store_name", "name"),
        ("store_location", "location"),
        ("store_city", "city"),
        ("store_state", "state"),
        ("store_country", "country"),
        ("store_phone", "phone"),
        ("store_email", "email"),
    ),
)

SUPPLIER = Entity(
    "supplier",
    "dim_supplier",
    "supplier_id",
    "supplier_nk",
    (
        ("supplier_name", "name"),
        ("supplier_contact", "contact"),
        ("supplier_email", "email"),
        ("supplier_phone", "phone"),
        ("supplier_address", "address"),
        ("supplier_city", "city"),
        ("supplier_country", "country"),
    ),
)

ENTITIES: tuple[Entity, ...] = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)

ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

# Raw name of each dimension attribute when the sales table is denormalised again.
WIDE_DATE_COLUMNS: list[tuple[str, str]] = [
    ("full_date", "full_date"),
    ("day", "day_of_month"),
    ("month", "month"),
    ("year", "year"),
    ("quarter", "quarter"),
    ("day_of_week", "day_of_week"),
    ("month_name", "month_name"),
]
