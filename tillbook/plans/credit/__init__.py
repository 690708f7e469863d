"""Credit granted to customers. Repayments are not recorded, so they are not deducted."""
