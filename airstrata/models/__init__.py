"""Statistical models of sensor behaviour and air quality, fitted by distributed aggregation or with Spark ML."""
