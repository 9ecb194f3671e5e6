"""Column-level building blocks: vocabulary constants and scalar expressions."""
