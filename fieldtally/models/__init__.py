"""Models for grade prediction, site discovery, taxon recommendation and anomaly detection."""
