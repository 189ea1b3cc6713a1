"""DataFrame-to-DataFrame operators over claim tables and scored pairs."""
