"""Record linkage: find person ids that belong to the same individual or household."""
