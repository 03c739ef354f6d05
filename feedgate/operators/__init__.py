"""DataFrame -> DataFrame steps: validation, records, batching, metrics,
feed-health profiles and ordered block scans."""
