"""Schemas for sale and listing records.

Feed pages and CSV extracts use mixed-case field names. All DataFrames use the lowercase
form.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthline.errors import MissingColumnsError

# Sale fields and their Spark types, using the feed's casing, in stored column order.
_SALE_FIELDS_DDL = """
    ListingKey bigint, BuyerAgentAOR string, ListAgentAOR string, Flooring string, ViewYN boolean,
    WaterfrontYN boolean, BasementYN boolean, PoolPrivateYN boolean, OriginalListPrice double,
    CloseDate date, ClosePrice double, ListAgentFirstName string, ListAgentLastName string,
    Latitude double, Longitude double, UnparsedAddress string, PropertyType string,
    LivingArea double, ListPrice double, DaysOnMarket double, ListOfficeName string,
    BuyerOfficeName string, CoListOfficeName string, ListAgentFullName string,
    CoListAgentFirstName string, CoListAgentLastName string, BuyerAgentMlsId string,
    BuyerAgentFirstName string, BuyerAgentLastName string, FireplacesTotal double,
    AssociationFeeFrequency string, AboveGradeFinishedArea double, ListingKeyNumeric bigint,
    MLSAreaMajor string, TaxAnnualAmount double, CountyOrParish string, MlsStatus string,
    ElementarySchool string, AttachedGarageYN boolean, ParkingTotal double, BuilderName string,
    PropertySubType string, LotSizeAcres double, SubdivisionName string, BuyerOfficeAOR string,
    YearBuilt double, StreetNumberNumeric double, ListingId string, BathroomsTotalInteger double,
    City string, TaxYear double, BuildingAreaTotal double, BedroomsTotal double,
    ContractStatusChangeDate date, ElementarySchoolDistrict string, CoBuyerAgentFirstName string,
    PurchaseContractDate date, ListingContractDate date, BelowGradeFinishedArea double,
    BusinessType string, StateOrProvince string, CoveredSpaces double, MiddleOrJuniorSchool string,
    FireplaceYN boolean, Stories double, HighSchool string, Levels string, LotSizeDimensions string,
    LotSizeArea double, MainLevelBedrooms double, NewConstructionYN boolean, GarageSpaces double,
    HighSchoolDistrict string, PostalCode string, AssociationFee double, LotSizeSquareFeet double,
    MiddleOrJuniorSchoolDistrict string, OriginatingSystemName string,
    OriginatingSystemSubName string
"""

# Sale fields that are absent from listing extracts.
_SALE_ONLY_FIELDS = """
    BuyerAgentAOR ListAgentAOR Flooring ViewYN WaterfrontYN BasementYN PoolPrivateYN
    OriginatingSystemName OriginatingSystemSubName
""".split()

_FEED_TYPES = dict(entry.split() for entry in _SALE_FIELDS_DDL.split(","))

FEED_FIELD_NAMES = tuple(_FEED_TYPES)
SALE_FIELDS = {name.lower(): data_type for name, data_type in _FEED_TYPES.items()}
LISTING_FIELDS = {
    name.lower(): data_type
    for name, data_type in _FEED_TYPES.items()
    if name not in _SALE_ONLY_FIELDS
}


@dataclass(frozen=True, eq=False)
class RecordKind:
    """Schema and extract configuration for a record type (sale or listing).

    Attributes:
        name: File name prefix, also used as the label in reports.
        fields: Column names and Spark types, in stored order.
        date_column: Date column that determines a record's month.
        price_column: Price column summed for control totals.
        status: Status a record must have to be extracted, or None for any status.
    """

    name: str
    fields: dict[str, str]
    date_column: str
    price_column: str
    status: str | None

    @property
    def file_pattern(self) -> str:
        """The glob pattern for this record type's CSV file names."""
        return f"{self.name}_*.csv"

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )


SOLD = RecordKind("sold", SALE_FIELDS, "closedate", "closeprice", "Closed")
LISTING = RecordKind(
    "listing", LISTING_FIELDS, "listingcontractdate", "listprice", None
)
RECORD_KINDS = (SOLD, LISTING)


def require_columns(
    df: DataFrame, required: Iterable[str], source: str = "the input"
) -> None:
    """Fail fast with a ``MissingColumnsError`` listing all required columns missing from ``df``."""
    missing = set(required) - {name.lower() for name in df.columns}
    if missing:
        raise MissingColumnsError(source, missing)
