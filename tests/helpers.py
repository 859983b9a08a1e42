"""Small builders shared by the tests."""

import datetime as dt

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("CAMPAIGN_DATE", T.StringType()),
        T.StructField("CAMPAIGN_RESPONSE", T.IntegerType()),
        T.StructField("AGE", T.LongType()),
        T.StructField("ANNUAL_INCOME", T.DoubleType()),
        T.StructField("TENURE_MONTHS", T.LongType()),
        T.StructField("CREDIT_SCORE", T.LongType()),
        T.StructField("EXISTING_PRODUCTS", T.LongType()),
        T.StructField("MONTHLY_SPEND", T.DoubleType()),
        T.StructField("AVG_MONTHLY_BALANCE", T.DoubleType()),
        T.StructField("DIGITAL_TXN_RATIO", T.DoubleType()),
        T.StructField("MOBILE_LOGINS_30D", T.LongType()),
        T.StructField("BRANCH_VISITS_6M", T.LongType()),
        T.StructField("WEB_VISITS_30D", T.LongType()),
        T.StructField("CREDIT_UTILIZATION", T.DoubleType()),
        T.StructField("DELINQUENCY_12M", T.LongType()),
        T.StructField("MARKETING_CONTACTS_90D", T.LongType()),
        T.StructField("DAYS_SINCE_LAST_TXN", T.LongType()),
        T.StructField("CUSTOMER_SEGMENT", T.StringType()),
        T.StructField("ACQUISITION_CHANNEL", T.StringType()),
        T.StructField("EMPLOYMENT_TYPE", T.StringType()),
        T.StructField("REGION_CODE", T.StringType()),
        T.StructField("LOADED_AT", T.TimestampType()),
    ]
)


def raw_row(cid=1, date="2026-03-14", label=1, income=60000.0, spend=1500.0, balance=20000.0, **kw):
    """One made-up warehouse row; keyword arguments override single fields by upper-case name."""
    base = {
        "CUSTOMER_ID": cid,
        "CAMPAIGN_DATE": date,
        "CAMPAIGN_RESPONSE": label,
        "AGE": 40,
        "ANNUAL_INCOME": income,
        "TENURE_MONTHS": 36,
        "CREDIT_SCORE": 680,
        "EXISTING_PRODUCTS": 3,
        "MONTHLY_SPEND": spend,
        "AVG_MONTHLY_BALANCE": balance,
        "DIGITAL_TXN_RATIO": 0.5,
        "MOBILE_LOGINS_30D": 20,
        "BRANCH_VISITS_6M": 2,
        "WEB_VISITS_30D": 10,
        "CREDIT_UTILIZATION": 0.3,
        "DELINQUENCY_12M": 0,
        "MARKETING_CONTACTS_90D": 6,
        "DAYS_SINCE_LAST_TXN": 12,
        "CUSTOMER_SEGMENT": "Mass",
        "ACQUISITION_CHANNEL": "Web",
        "EMPLOYMENT_TYPE": "Salaried",
        "REGION_CODE": "R1",
        "LOADED_AT": dt.datetime(2026, 3, 15, 2, 0, 0),
    }
    for k, v in kw.items():
        base[k.upper()] = v
    return tuple(base[f.name] for f in RAW_SCHEMA.fields)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
