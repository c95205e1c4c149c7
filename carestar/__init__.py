"""carestar: a Spark-native star schema for hospital claims.

Raw provider, patient, diagnosis and claim feeds are turned into four
dimensions and a fact table, checked, stored as Parquet tables and queried
with reports on spending, payer mix, readmissions, trends, patient groups and
provider efficiency.  Everything runs as DataFrame / Spark SQL plans.
"""

__version__ = "0.1.0"
