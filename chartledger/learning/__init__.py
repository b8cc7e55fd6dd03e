"""Models trained on registry data on the cluster and applied as column expressions."""
