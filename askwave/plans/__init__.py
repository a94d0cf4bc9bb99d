"""How work is laid out on the cluster: lineage cuts, hot keys and loops."""
