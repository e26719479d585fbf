"""Graph analysis of voyages: routes between ports and relationships between vessels."""
