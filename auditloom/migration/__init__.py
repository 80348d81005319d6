"""Plan host migrations from fleet-wide inventories. Jobs return tables and never modify hosts."""
