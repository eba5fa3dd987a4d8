"""dashgov: a Spark-native governance catalog for business-intelligence dashboards.

Provider extracts (workspaces, apps, users, access grants) land in bronze,
are conformed into silver and joined into the gold catalog that serving reads.
Stewards' review decisions, users' favorites and embedded visuals are kept as
snapshot state tables that batch and streaming jobs update.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
builder; nothing collects data to the driver.
"""

__version__ = "0.1.0"
