"""Document operators. They take DataFrames or stored tables and hard-code no input paths."""
