('placed', 'shipped', 'cancelled', 'refunded')
