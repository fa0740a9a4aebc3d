"""Record layouts and the fixed names used across the package."""

from pyspark.sql import types as T

CONSUMER_SCHEMA = T.StructType([
    T.StructField("consumerId", T.IntegerType()),
    T.StructField("consumerPhase", T.StringType()),
    T.StructField("consumerLoyaltyState", T.StringType()),
    T.StructField("consumerLoyaltyChangeState", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

EVENT_DATE_SCHEMA = T.StructType([
    T.StructField("localDateTime", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("timeOfDay", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("epochMilli", T.LongType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("weekDay", T.IntegerType()),
])

# One event on one order element, as written to and read from the rated log.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("paymentType", T.StringType()),
    T.StructField("orderId", T.IntegerType()),
    T.StructField("orderExternalId", T.StringType()),
    T.StructField("baseConsumer", CONSUMER_SCHEMA),
    T.StructField("eventDateBlock", EVENT_DATE_SCHEMA),
    T.StructField("organizationId", T.IntegerType()),
    T.StructField("organizationName", T.StringType()),
    T.StructField("storeId", T.IntegerType()),
    T.StructField("storeName", T.StringType()),
    T.StructField("storeLocationCity", T.StringType()),
    T.StructField("campaignId", T.IntegerType()),
    T.StructField("orderElementType", T.StringType()),
    T.StructField("orderElementChangeType", T.StringType()),
    T.StructField("orderElementName", T.StringType()),
    T.StructField("productId", T.LongType()),
    T.StructField("productOptionGroupId", T.LongType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("discount", T.IntegerType()),
    T.StructField("currency", T.StringType()),
])

TRANSACTION_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]

RECOMMENDATION_ENTRY = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("rating", T.FloatType()),
])
RECOMMENDATION_LIST = T.ArrayType(RECOMMENDATION_ENTRY)

# A stored recommendation document; exactly one tag is set for segment collections.
RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("consumerId", T.IntegerType()),
    T.StructField("recommendations", RECOMMENDATION_LIST),
    T.StructField("weekDay", T.LongType()),
    T.StructField("timeOfDay", T.StringType()),
    T.StructField("organizationId", T.LongType()),
    T.StructField("timestamp", T.StringType()),
])
DOCUMENT_COLUMNS = [f.name for f in RECOMMENDATION_SCHEMA.fields]
SEGMENT_TAGS = ["weekDay", "timeOfDay", "organizationId"]
DOCUMENT_IDENTITY = ["collection", "consumerId", "weekDay", "timeOfDay", "organizationId"]

# Rating scale, model settings and names of the published collections.
MIN_RATING = 1
MAX_RATING = 5
DELETION = "DELETION"
TOP_K = 10
ALS_RANK = 10
ALS_MAX_ITER = 5
ALS_REG_PARAM = 0.01
DATABASE = "recommendationDB"
GENERAL_COLLECTION = "userGeneralRecommendations"
WEEKDAY_COLLECTION = "userWeekDayRecommendations"
TIME_OF_DAY_COLLECTION = "userTimeOfDayRecommendations"
ORGANIZATION_COLLECTION = "userOrganizationRecommendations"
COLLECTIONS = [GENERAL_COLLECTION, WEEKDAY_COLLECTION, TIME_OF_DAY_COLLECTION,
               ORGANIZATION_COLLECTION]

# Segment family -> (tag column, field of a transaction, type of the tag, collection).
FAMILIES = {
    "weekDay": ("eventDateBlock.weekDay", T.LongType(), WEEKDAY_COLLECTION),
    "timeOfDay": ("eventDateBlock.timeOfDay", T.StringType(), TIME_OF_DAY_COLLECTION),
    "organizationId": ("organizationId", T.LongType(), ORGANIZATION_COLLECTION),
}
COLLECTION_TAG = {GENERAL_COLLECTION: None, WEEKDAY_COLLECTION: "weekDay",
                  TIME_OF_DAY_COLLECTION: "timeOfDay",
                  ORGANIZATION_COLLECTION: "organizationId"}
