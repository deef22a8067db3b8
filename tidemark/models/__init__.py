"""Statistical and ML models. Spark scans the data, and only fixed-size parameters are collected to the driver."""
