"""Jobs that evaluate fare estimates against actual quoted fares."""
