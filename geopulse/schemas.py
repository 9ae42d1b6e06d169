"""Record schemas of the feed, the stage topics and the map dimension."""

from __future__ import annotations

from pyspark.sql import types as T

# The post envelope as the cleaning stage reads it: post, included users and
# the rules that matched. Rule ids are 64-bit; a quoted id parses to null.
ENVELOPE_DDL = (
    "data struct<id:string,text:string,author_id:string>, "
    "includes struct<users:array<struct<id:string,name:string,location:string,username:string>>>, "
    "matching_rules array<struct<id:bigint,tag:string>>"
)

# Only what the state count needs: parsing less keeps the hot path cheap.
LOCATIONS_ONLY_DDL = "includes struct<users:array<struct<location:string>>>"

# The envelope with the optional fields the feed may carry when expansions and
# extra post fields were requested.
FULL_ENVELOPE_DDL = (
    "data struct<id:string,text:string,author_id:string,created_at:string,lang:string,"
    "source:string,geo:struct<place_id:string>>, "
    "includes struct<users:array<struct<id:string,name:string,location:string,username:string>>,"
    "places:array<struct<id:string,full_name:string,name:string,country:string,country_code:string,"
    "place_type:string,geo:string,contained_within:array<string>>>>, "
    "matching_rules array<struct<id:bigint,tag:string>>"
)

# A geocoded state record on the state topic.
STATE_DDL = "state string, country string"

# Columns of a topic record, as a Kafka source delivers them (broker time as ts).
TOPIC_RECORD = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Default state name to map code table: the 50 states and 5 territories with
# their numeric FIPS codes as unpadded text. The District of Columbia (11) is
# not in it, so it is never drawn.
DEFAULT_STATE_CODES = [
    ("Alabama", "1"), ("Alaska", "2"), ("Arizona", "4"), ("Arkansas", "5"),
    ("California", "6"), ("Colorado", "8"), ("Connecticut", "9"), ("Delaware", "10"),
    ("Florida", "12"), ("Georgia", "13"), ("Hawaii", "15"), ("Idaho", "16"),
    ("Illinois", "17"), ("Indiana", "18"), ("Iowa", "19"), ("Kansas", "20"),
    ("Kentucky", "21"), ("Louisiana", "22"), ("Maine", "23"), ("Maryland", "24"),
    ("Massachusetts", "25"), ("Michigan", "26"), ("Minnesota", "27"), ("Mississippi", "28"),
    ("Missouri", "29"), ("Montana", "30"), ("Nebraska", "31"), ("Nevada", "32"),
    ("New Hampshire", "33"), ("New Jersey", "34"), ("New Mexico", "35"), ("New York", "36"),
    ("North Carolina", "37"), ("North Dakota", "38"), ("Ohio", "39"), ("Oklahoma", "40"),
    ("Oregon", "41"), ("Pennsylvania", "42"), ("Rhode Island", "44"), ("South Carolina", "45"),
    ("South Dakota", "46"), ("Tennessee", "47"), ("Texas", "48"), ("Utah", "49"),
    ("Vermont", "50"), ("Virginia", "51"), ("Washington", "53"), ("West Virginia", "54"),
    ("Wisconsin", "55"), ("Wyoming", "56"), ("American Samoa", "60"), ("Guam", "66"),
    ("Northern Mariana Islands", "69"), ("Puerto Rico", "72"), ("Virgin Islands", "78"),
]

# Disconnect codes after which the feed must not reconnect.
FATAL_DISCONNECT_CODES = (2, 5, 6, 7)
