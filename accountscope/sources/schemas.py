"""Declared schemas of the CRM star schema.

Every reader uses these; types are never inferred.  All columns are nullable
because the raw extracts are dirty.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, I, D, S, T = LongType(), IntegerType(), DoubleType(), StringType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ACCOUNTS = _schema(
    ("Customer_ID", L), ("Geo_ID", L), ("Industry_ID", L), ("Product_ID", L),
    ("Churn", I), ("Next_Quarter_Revenue_USD", D),
    ("Contract_Start_Date", S), ("Contract_End_Date", S), ("CSM_Name", S), ("Cluster_Label", S),
    ("Tenure_Months", L), ("Licenses_Purchased", L), ("Daily_Active_Users", L),
    ("Support_Tickets", L), ("Escalated_Tickets", L),
    ("ACV_USD", D), ("Lifetime_Revenue_USD", D), ("Add_On_Revenue_USD", D),
    ("Payment_Delay_Days", D), ("Health_Score", D), ("CSAT_Score", D), ("NPS_Score", D),
    ("Renewal_Probability", D),
    ("Account_Tier", S), ("Company_Size", S), ("Contract_Type", S), ("Renewal_Risk_Flag", S),
    ("Price_Sensitivity", S), ("Feature_Adoption_Pct", D), ("Discount_Pct", D), ("Employees", D),
    ("Executive_Sponsor", S), ("Onboarding_Completed", S), ("Competitor_Mentioned", S),
)

BILLING_TRANSACTIONS = _schema(
    ("Transaction_ID", S), ("Customer_ID", L), ("Fiscal_Quarter", S), ("Transaction_Type", S),
    ("Net_Revenue_USD", D), ("Total_Billed_USD", D), ("Add_On_Revenue_USD", D),
    ("Discount_Pct", D), ("Payment_Delay_Days", D), ("Auto_Renewal", S), ("Payment_Status", S),
    ("Loaded_At", T),
)

USAGE_SNAPSHOTS = _schema(
    ("Customer_ID", L), ("Snapshot_Month", S),
    ("Daily_Active_Users", D), ("Monthly_Active_Users", D), ("Feature_Adoption_Pct", D),
    ("API_Calls_Monthly", D), ("License_Utilization_Pct", D), ("Sessions_Total", D),
    ("Avg_Session_Min", D), ("Mobile_Sessions_Pct", D), ("Integrations_Active", D),
    ("Automations_Triggered", D), ("Reports_Generated", D), ("Storage_Used_GB", D),
    ("Errors_Logged", D), ("Uptime_Pct", D), ("Loaded_At", T),
)

ENGAGEMENT_LOG = _schema(
    ("Engagement_Event_ID", S), ("Customer_ID", L), ("Event_Type", S), ("Score", D),
    ("Resolution_Days", D), ("Sentiment", S), ("SLA_Breached", S), ("Escalated_To_Manager", S),
    ("Follow_Up_Required", S), ("Resolution_Status", S), ("Logged_At", T), ("Loaded_At", T),
)

GEOGRAPHIES = _schema(
    ("Geo_ID", L), ("Continent", S), ("Subregion", S), ("Country", S), ("ISO2", S), ("City", S),
    ("Currency", S), ("FX_Rate_To_USD", D), ("Market_Tier", S), ("GDP_Per_Capita_USD", L),
    ("SaaS_Maturity", S), ("Country_Weight", L),
)

INDUSTRIES = _schema(
    ("Industry_ID", L), ("Industry", S), ("Domain", S), ("Business_Model", S),
    ("Regulatory_Complexity", S), ("Sector", S), ("Relative_Churn_Risk", S), ("Weight", L),
)

PRODUCTS = _schema(
    ("Product_ID", L), ("SKU", S), ("Plan_Type", S), ("Module", S), ("Base_Monthly_Price_USD", L),
    ("Included_Licenses", L), ("API_Limit_Monthly", L), ("SLA_Uptime_Pct", D),
    ("Support_Level", S), ("AI_Features_Included", S),
)

BRIEFINGS = _schema(
    ("Briefing_ID", L), ("Customer_ID", L), ("Generated_At", T), ("Model_Name", S),
    ("Finish_Reason", S), ("Profile_Json", S), ("Body", S),
)

SCORE_REQUESTS = _schema(
    ("Request_ID", L), ("Customer_ID", L), ("Requested_At", T), ("Channel", S), ("Arrived_At", T),
)

SCHEMAS: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "billing_transactions": BILLING_TRANSACTIONS,
    "usage_snapshots": USAGE_SNAPSHOTS,
    "engagement_log": ENGAGEMENT_LOG,
    "geographies": GEOGRAPHIES,
    "industries": INDUSTRIES,
    "products": PRODUCTS,
    "briefings": BRIEFINGS,
    "score_requests": SCORE_REQUESTS,
}

# The seven tables of the star schema and the key each is checked on.
STAR_TABLES: dict[str, str] = {
    "accounts": "Customer_ID",
    "billing_transactions": "Customer_ID",
    "usage_snapshots": "Customer_ID",
    "engagement_log": "Customer_ID",
    "geographies": "Geo_ID",
    "industries": "Industry_ID",
    "products": "Product_ID",
}

DIMENSION_KEYS: dict[str, str] = {
    "geographies": "Geo_ID",
    "industries": "Industry_ID",
    "products": "Product_ID",
}

# Categorical account columns that the encoder and the mode fill work on.
ACCOUNT_CATEGORICALS = [
    "Cluster_Label", "Account_Tier", "Company_Size", "Contract_Type", "Renewal_Risk_Flag",
    "Price_Sensitivity", "Executive_Sponsor", "Onboarding_Completed", "Competitor_Mentioned",
]


def numeric_columns(schema: StructType, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name for f in schema.fields
        if isinstance(f.dataType, (LongType, IntegerType, DoubleType)) and f.name not in exclude
    ]
