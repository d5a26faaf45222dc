"""Build and maintain the warehouse: staging, star schema, RFM, refresh and audits."""
