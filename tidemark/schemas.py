"""Column lists and declared schemas of the record kinds.

Column names and their order are those the warehouse tables and documents
carry; loads that match target columns by position depend on this order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
LONG = LongType()
STRING = StringType()


def _fields(spec: str) -> list[tuple[str, DataType]]:
    kinds = {"INT": INT, "BIGINT": LONG, "STRING": STRING}
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append((name, kinds[kind]))
    return out


def struct(fields: list[tuple[str, DataType]]) -> StructType:
    """A schema of nullable fields from (name, type) pairs."""
    return StructType([StructField(n, t, True) for n, t in fields])


# The 34 columns of an event document, in document order.
EVENT_FIELDS = _fields(
    "_td_current_appversion INT, _td_current_city INT, _td_current_country INT,"
    " _td_current_network INT, _td_current_operator INT, _td_current_province INT,"
    " _td_event_count INT, _td_event_duration BIGINT, _td_event_label STRING,"
    " _td_miniprogram_type INT, _td_qrcode_name STRING, _td_reffer STRING, _td_scene INT,"
    " _td_sdk_source INT, _td_utm_all STRING, _td_utm_campaign STRING,"
    " _td_utm_content STRING, _td_utm_medium STRING, _td_utm_source STRING,"
    " _td_utm_term STRING, accountoffset BIGINT, distinctid STRING, event STRING,"
    " eventid INT, eventtype INT, isvistor INT, offset BIGINT, ownerid STRING,"
    " ownertype INT, productid INT, starttime BIGINT, starttime_day INT,"
    " tenantid STRING, updatetime BIGINT"
)
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]
EVENT_SCHEMA = struct(EVENT_FIELDS)

# The 28 columns of the warehouse action table: the event columns without the
# label, mini-program, QR code, scene, SDK source and utm content, eventid last.
ACTION_COLUMNS = [
    "_td_current_appversion", "_td_current_city", "_td_current_country",
    "_td_current_network", "_td_current_operator", "_td_current_province",
    "_td_event_count", "_td_event_duration", "_td_reffer", "_td_utm_all",
    "_td_utm_campaign", "_td_utm_medium", "_td_utm_source", "_td_utm_term",
    "accountoffset", "distinctid", "event", "eventtype", "isvistor", "offset",
    "ownerid", "ownertype", "productid", "starttime", "starttime_day", "tenantid",
    "updatetime", "eventid",
]

# The 28 columns of the account profile table, in table order.
PROFILE_FIELDS = _fields(
    "_td_brand INT, _td_browser INT, _td_channel INT, _td_mobile INT, _td_pixel INT,"
    " _td_platform INT, _td_sdk_source INT, accountid STRING, accountoffset BIGINT,"
    " accounttype INT, age INT, birthday STRING, distinctid STRING, educational STRING,"
    " gender STRING, islastaccount INT, islastdevice INT, name STRING, offset BIGINT,"
    " ownerid STRING, ownertype INT, personcity INT, personcountry INT,"
    " personprovince INT, productid INT, profession STRING, tenantid STRING,"
    " updatetime BIGINT"
)
PROFILE_COLUMNS = [n for n, _ in PROFILE_FIELDS]
PROFILE_SCHEMA = struct(PROFILE_FIELDS)

# Profile documents carry the 28 profile columns and then 8 more attributes.
ACCOUNT_DOC_FIELDS = PROFILE_FIELDS + _fields(
    "_td_email STRING, _td_getui_id STRING, _td_huawei_id STRING, _td_ios_id STRING,"
    " _td_jiguang_id STRING, _td_os INT, _td_phonenum STRING, _td_xiaomi_id STRING"
)
ACCOUNT_DOC_COLUMNS = [n for n, _ in ACCOUNT_DOC_FIELDS]
ACCOUNT_DOC_SCHEMA = struct(ACCOUNT_DOC_FIELDS)

# The primary key of the account profile table.
PROFILE_KEY = ["productid", "offset", "accountoffset"]

# The 15 profile attributes that enrichment appends to each event, in order.
ENRICH_ATTRIBUTES = [
    "_td_brand", "_td_browser", "_td_channel", "_td_email", "_td_getui_id",
    "_td_huawei_id", "_td_ios_id", "_td_jiguang_id", "_td_mobile", "_td_os",
    "_td_phonenum", "_td_pixel", "_td_platform", "_td_xiaomi_id", "accounttype",
]

# The 59 columns of a device profile; the key is the first three.
DEVICE_FIELDS = _fields(
    "productid INT, sourceid INT, deviceproductoffset BIGINT, age INT,"
    " appversioncode INT, appversionname STRING, birthday STRING, brandid INT,"
    " browserid INT, carrierid INT, channelid INT, childstatus STRING,"
    " childstatusid INT, cityid INT, countryid INT, cur_appversioncode INT,"
    " cur_appversionname STRING, cur_carrierid INT, cur_channelid INT,"
    " cur_cityid INT, cur_countryid INT, cur_ip STRING, cur_networkid INT,"
    " cur_osid INT, cur_provinceid INT, deviceid STRING, educational STRING,"
    " educationalid INT, email STRING, firm STRING, firstlogintime BIGINT,"
    " firstvisittime BIGINT, gender STRING, ip STRING, isaccountlastupdate INT,"
    " islastupdate INT, lastsessiontime BIGINT, marriage STRING, marriageid INT,"
    " mobileid INT, name STRING, networkid INT, organizationid INT, osid INT,"
    " personcity INT, personcityid INT, personcountry INT, personcountryid INT,"
    " personprovince INT, personprovinceid INT, pixelid INT, platformid INT,"
    " profession STRING, professionid INT, provinceid INT, relatedaccountid INT,"
    " relatedaccountproductoffset BIGINT, telephone STRING, test_firm STRING"
)
DEVICE_COLUMNS = [n for n, _ in DEVICE_FIELDS]
DEVICE_KEY = ["productid", "sourceid", "deviceproductoffset"]
# The keyed source also carries when each row last changed.
DEVICE_SOURCE_FIELDS = DEVICE_FIELDS + [("process_time", LONG)]
DEVICE_SOURCE_COLUMNS = [n for n, _ in DEVICE_SOURCE_FIELDS]
DEVICE_SOURCE_SCHEMA = struct(DEVICE_SOURCE_FIELDS)
# Snapshot rows carry the ring slot they belong to.
SLOT_COLUMN = "partitionid"
SNAPSHOT_FIELDS = DEVICE_FIELDS + [(SLOT_COLUMN, INT)]
SNAPSHOT_COLUMNS = [n for n, _ in SNAPSHOT_FIELDS]
SNAPSHOT_SCHEMA = struct(SNAPSHOT_FIELDS)
DEVICE_SCHEMA = struct(DEVICE_FIELDS)

# The 13 columns of the behaviour table.
BEHAVIOUR_FIELDS = _fields(
    "eventid INT, _td_current_appversion INT, _td_current_city INT,"
    " _td_current_country INT, _td_current_network INT, _td_current_operator INT,"
    " _td_current_province INT, _td_event_count INT, _td_interval_duration BIGINT,"
    " event STRING, eventName STRING, eventType INT, startTime BIGINT"
)
BEHAVIOUR_COLUMNS = [n for n, _ in BEHAVIOUR_FIELDS]

# The 17 columns of the slim profile table.
SLIM_PROFILE_FIELDS = _fields(
    "identity_id STRING, _td_brand INT, _td_browser INT, _td_channel INT,"
    " _td_mobile INT, _td_pixel INT, _td_platform INT, _td_sdk_source INT, age INT,"
    " birthday STRING, educational STRING, gender STRING, personcity INT,"
    " personcountry INT, personprovince INT, profession STRING, recTime BIGINT"
)
SLIM_PROFILE_COLUMNS = [n for n, _ in SLIM_PROFILE_FIELDS]

# The 28 columns of the legacy action table, eventid last.
LEGACY_ACTION_FIELDS = _fields(
    "cur_appversioncode INT, cur_appversionname STRING, cur_browserid INT,"
    " cur_carrierid INT, cur_channelid INT, cur_cityid INT, cur_countryid INT,"
    " cur_ip STRING, cur_networkid INT, cur_osid INT, cur_provinceid INT,"
    " deviceproductoffset BIGINT, duration BIGINT, eventcount INT, eventlabelid INT,"
    " eventtypeid INT, organizationid INT, platformid INT, productid INT,"
    " relatedaccountproductoffset BIGINT, sessionduration BIGINT, sessionid STRING,"
    " sessionstarttime BIGINT, sessionstatus INT, sourceid INT, starttime BIGINT,"
    " starttimestr STRING, eventid INT"
)
LEGACY_ACTION_COLUMNS = [n for n, _ in LEGACY_ACTION_FIELDS]
LEGACY_DOC_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in LEGACY_ACTION_FIELDS]
    + [
        StructField(
            "params",
            StructType(
                [
                    StructField("page", STRING, True),
                    StructField("ref", STRING, True),
                    StructField("tags", ArrayType(STRING, True), True),
                ]
            ),
            True,
        )
    ]
)

# The database dictionary.
DICTIONARY_FIELDS = _fields(
    "id INT, item_type STRING, item_code STRING, item_name STRING, parent_id INT"
)
DICTIONARY_SCHEMA = struct(DICTIONARY_FIELDS)

# Text-staged profile rows: origin of the line, then every profile column as text.
STAGED_PROFILE_SCHEMA = struct(
    [("source_file", STRING), ("line_no", LONG)] + [(n, STRING) for n in PROFILE_COLUMNS]
)
