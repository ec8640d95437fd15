"""Reports, audits and dated exports for a farm support programme, built on Spark."""
