from pricetide.cli import main

main()
