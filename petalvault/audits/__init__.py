"""Data quality audits for records that the loaders would silently drop, duplicate or misparse."""
