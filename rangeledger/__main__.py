from rangeledger.cli import main

main()
