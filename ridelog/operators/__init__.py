"""DataFrame -> DataFrame operators: contracts, log audits, metrics, joins, scoring."""
