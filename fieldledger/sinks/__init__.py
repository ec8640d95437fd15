"""Output sinks: chunked datasets, bundles, a shared drive and updatable tables."""
