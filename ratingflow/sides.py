"""The user and business entity types and their column names."""

from dataclasses import dataclass


@dataclass(frozen=True)
class EntityType:
    """An entity type (user or business) and its column names.

    Attributes:
        name: ``user`` or ``business``.
        key: Name of the id column.
        mean: Name of the profile column that holds the mean rating.
    """

    name: str
    key: str
    mean: str

    @property
    def count_feature(self) -> str:
        """Name of the feature column derived from the profile's ``review_count``."""
        return f"{self.name}_review_count"

    @property
    def mean_feature(self) -> str:
        """Name of the feature column derived from the profile's mean rating."""
        return f"{self.name}_{self.mean}"


USER = EntityType("user", "user_id", "average_stars")
BUSINESS = EntityType("business", "business_id", "stars")
ENTITY_TYPES = (USER, BUSINESS)

# Composite key for tables that hold both entity types.
ENTITY_KEY_COLUMNS = ["side", "entity_id"]
