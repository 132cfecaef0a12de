"""Writers: tab-separated text, staged tables, graph files and batched graph-store loads."""
