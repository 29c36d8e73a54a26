SELECT * FROM engagement_log WHERE Customer_ID IS NOT NULL
