"""Feed and code-list specifications.

Every feed archive is a headerless, tab-separated file whose columns are known
only by position.  A :class:`FeedSpec` names those columns, gives the Spark type
each one is converted to, and lists the validation rules (required columns,
unsigned integers, 32-bit counters) that decide whether a line is usable.

The column lists below are the published format of the news-event feed
(version 2 of its events, mentions and knowledge-graph exports); their order
and spelling must stay exactly as published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

UINT32_MAX = 4294967295

# Events export: 61 columns in file order, with the type each becomes.
EVENT_COLUMNS: list[tuple[str, str]] = [
    ("GLOBALEVENTID", "bigint"),
    ("SQLDATE", "date"),
    ("MonthYear", "bigint"),
    ("Year", "bigint"),
    ("FractionDate", "double"),
    ("Actor1Code", "string"),
    ("Actor1Name", "string"),
    ("Actor1CountryCode", "string"),
    ("Actor1KnownGroupCode", "string"),
    ("Actor1EthnicCode", "string"),
    ("Actor1Religion1Code", "string"),
    ("Actor1Religion2Code", "string"),
    ("Actor1Type1Code", "string"),
    ("Actor1Type2Code", "string"),
    ("Actor1Type3Code", "string"),
    ("Actor2Code", "string"),
    ("Actor2Name", "string"),
    ("Actor2CountryCode", "string"),
    ("Actor2KnownGroupCode", "string"),
    ("Actor2EthnicCode", "string"),
    ("Actor2Religion1Code", "string"),
    ("Actor2Religion2Code", "string"),
    ("Actor2Type1Code", "string"),
    ("Actor2Type2Code", "string"),
    ("Actor2Type3Code", "string"),
    ("IsRootEvent", "bigint"),
    ("EventCode", "string"),
    ("EventBaseCode", "string"),
    ("EventRootCode", "string"),
    ("QuadClass", "bigint"),
    ("GoldsteinScale", "float"),
    ("NumMentions", "bigint"),
    ("NumSources", "bigint"),
    ("NumArticles", "bigint"),
    ("AvgTone", "float"),
    ("Actor1Geo_Type", "string"),
    ("Actor1Geo_FullName", "string"),
    ("Actor1Geo_CountryCode", "string"),
    ("Actor1Geo_ADM1Code", "string"),
    ("Actor1Geo_ADM2Code", "string"),
    ("Actor1Geo_Lat", "float"),
    ("Actor1Geo_Long", "float"),
    ("Actor1Geo_FeatureID", "string"),
    ("Actor2Geo_Type", "string"),
    ("Actor2Geo_FullName", "string"),
    ("Actor2Geo_CountryCode", "string"),
    ("Actor2Geo_ADM1Code", "string"),
    ("Actor2Geo_ADM2Code", "string"),
    ("Actor2Geo_Lat", "float"),
    ("Actor2Geo_Long", "float"),
    ("Actor2Geo_FeatureID", "string"),
    ("ActionGeo_Type", "string"),
    ("ActionGeo_FullName", "string"),
    ("ActionGeo_CountryCode", "string"),
    ("ActionGeo_ADM1Code", "string"),
    ("ActionGeo_ADM2Code", "string"),
    ("ActionGeo_Lat", "float"),
    ("ActionGeo_Long", "float"),
    ("ActionGeo_FeatureID", "string"),
    ("DATEADDED", "timestamp_ntz"),
    ("SOURCEURL", "string"),
]

# Mentions export: 16 columns in file order.
MENTION_COLUMNS: list[tuple[str, str]] = [
    ("GLOBALEVENTID", "bigint"),
    ("EventTimeDate", "timestamp_ntz"),
    ("MentionTimeDate", "timestamp_ntz"),
    ("MentionType", "bigint"),
    ("MentionSourceName", "string"),
    ("MentionIdentifier", "string"),
    ("SentenceID", "bigint"),
    ("Actor1CharOffset", "bigint"),
    ("Actor2CharOffset", "bigint"),
    ("ActionCharOffset", "bigint"),
    ("InRawText", "bigint"),
    ("Confidence", "bigint"),
    ("MentionDocLen", "bigint"),
    ("MentionDocTone", "double"),
    ("MentionDocTranslationInfo", "string"),
    ("Extras", "string"),
]

# Knowledge-graph export: 27 columns in file order; packed lists stay text.
GKG_COLUMNS: list[tuple[str, str]] = [
    ("GKGRECORDID", "string"),
    ("DATE", "timestamp_ntz"),
    ("SourceCollectionIdentifier", "string"),
    ("SourceCommonName", "string"),
    ("DocumentIdentifier", "string"),
    ("Counts", "string"),
    ("V2Counts", "string"),
    ("Themes", "string"),
    ("V2Themes", "string"),
    ("Locations", "string"),
    ("V2Locations", "string"),
    ("Persons", "string"),
    ("V2Persons", "string"),
    ("Organizations", "string"),
    ("V2Organizations", "string"),
    ("V2Tone", "string"),
    ("Dates", "string"),
    ("GCAM", "string"),
    ("SharingImage", "string"),
    ("RelatedImages", "string"),
    ("SocialImageEmbeds", "string"),
    ("SocialVideoEmbeds", "string"),
    ("Quotations", "string"),
    ("AllNames", "string"),
    ("Amounts", "string"),
    ("TranslationInfo", "string"),
    ("Extras", "string"),
]


@dataclass(frozen=True)
class FeedSpec:
    """Everything the loader needs to know about one feed.

    ``token`` is the case-sensitive substring that marks the feed's archives in
    a file list.  ``required`` columns must be non-null, ``unsigned`` integers
    must be non-negative and ``uint32`` integers must also fit 32 bits.
    ``order_by`` is the storage order inside each lake partition and
    ``event_time`` the column whose month partitions the warehouse table.
    """

    name: str
    token: str
    columns: list[tuple[str, str]]
    required: tuple[str, ...] = ()
    unsigned: tuple[str, ...] = ()
    uint32: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    event_time: str | None = None

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def raw_schema(self) -> T.StructType:
        """All fields as text, plus the archive each line came from."""
        fields = [T.StructField(c, T.StringType()) for c in self.names]
        fields.append(T.StructField("source_file", T.StringType()))
        return T.StructType(fields)

    def lake_ddl(self) -> str:
        cols = [f"`{c}` {t}" for c, t in self.columns]
        cols += ["`source_file` string", "`ingest_date` date"]
        return ", ".join(cols)


EVENTS = FeedSpec(
    name="events",
    token="export",
    columns=EVENT_COLUMNS,
    required=("GLOBALEVENTID", "SQLDATE", "MonthYear", "Year"),
    unsigned=(
        "GLOBALEVENTID", "MonthYear", "Year", "IsRootEvent", "QuadClass",
        "NumMentions", "NumSources", "NumArticles",
    ),
    uint32=(
        "MonthYear", "Year", "IsRootEvent", "QuadClass",
        "NumMentions", "NumSources", "NumArticles",
    ),
    order_by=("SQLDATE", "GLOBALEVENTID"),
    event_time="SQLDATE",
)

MENTIONS = FeedSpec(
    name="mentions",
    token="mentions",
    columns=MENTION_COLUMNS,
    required=("GLOBALEVENTID", "EventTimeDate", "MentionTimeDate", "MentionType"),
    unsigned=("GLOBALEVENTID",),
    order_by=("EventTimeDate", "GLOBALEVENTID"),
    event_time="EventTimeDate",
)

GKG = FeedSpec(
    name="gkg",
    token="gkg",
    columns=GKG_COLUMNS,
    order_by=("DATE", "GKGRECORDID"),
    event_time="DATE",
)

FEEDS = {spec.name: spec for spec in (EVENTS, MENTIONS, GKG)}


@dataclass(frozen=True)
class LookupSpec:
    """One code list: its table name, column names and whether line 1 is a header."""

    list_name: str
    code_column: str
    label_column: str
    has_header: bool = True

    @property
    def table(self) -> str:
        return self.list_name


# The eight code lists: table name, the two column names, and whether the
# first line of the published file is a header.
LOOKUPS: dict[str, LookupSpec] = {
    spec.list_name: spec
    for spec in (
        LookupSpec("cameo_type", "Code", "Label"),
        LookupSpec("cameo_religion", "Code", "Label"),
        LookupSpec("cameo_knowngroup", "Code", "Label"),
        LookupSpec("cameo_goldsteinscale", "CameoEventCode", "GoldsteinScale"),
        LookupSpec("cameo_eventcodes", "CameoEventCode", "EventDescription"),
        LookupSpec("cameo_ethnic", "Code", "Label"),
        LookupSpec("cameo_country", "Code", "Label"),
        LookupSpec("cameo_fipscountry", "Code", "Label", has_header=False),
    )
}

MANIFEST_RAW_SCHEMA = T.StructType(
    [
        T.StructField("Size", T.StringType()),
        T.StructField("Id", T.StringType()),
        T.StructField("FileUrl", T.StringType()),
    ]
)

SUMMARY_COLUMNS: list[tuple[str, str]] = [
    ("Id", "bigint"),
    ("RecordDate", "date"),
    ("IsRootEvent", "bigint"),
    ("EventCode", "string"),
    ("EventBaseCode", "string"),
    ("GoldsteinScale", "float"),
    ("NumMentions", "bigint"),
    ("NumSources", "bigint"),
    ("NumArticles", "bigint"),
    ("AvgTone", "float"),
    ("ActionGeo_Lat", "float"),
    ("ActionGeo_Long", "float"),
    ("Actor1_Country", "string"),
    ("Actor2_Country", "string"),
    ("EventDescription", "string"),
    ("EventType", "string"),
]

# Columns that lake-load reports show for events (a readable subset of the 63).
EVENT_REPORT_COLUMNS = [
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate", "Actor1Name",
    "Actor1CountryCode", "EventCode", "QuadClass", "GoldsteinScale", "NumMentions",
    "AvgTone", "ActionGeo_Lat", "ActionGeo_Long", "DATEADDED", "SOURCEURL",
    "source_file", "ingest_date",
]

MENTION_REPORT_COLUMNS = [c for c, _ in MENTION_COLUMNS] + ["source_file", "ingest_date"]
GKG_REPORT_COLUMNS = [c for c, _ in GKG_COLUMNS] + ["source_file", "ingest_date"]
