"""Jobs: wiring of sources, operators and sinks into runnable units taking (spark, folder)."""
